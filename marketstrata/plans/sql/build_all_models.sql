-- uses: gold_daily_stock_summary, gold_ticker_performance, gold_news_volume
SELECT model, layer, if(layer = 'gold', 'table', 'view') AS materialized, count(ticker) AS row_count,
       count(DISTINCT ticker) AS ticker_count, min(date) AS first_date, max(date) AS last_date
FROM (VALUES
    ('stg_stock_prices', 'bronze'), ('stg_news_articles', 'bronze'),
    ('silver_stock_prices', 'silver'), ('silver_news_articles', 'silver'),
    ('gold_daily_stock_summary', 'gold'), ('gold_ticker_performance', 'gold'), ('gold_news_volume', 'gold')
) AS models (model, layer)
LEFT JOIN (
    SELECT 'stg_stock_prices' AS model, ticker, date FROM stg_stock_prices
    UNION ALL SELECT 'stg_news_articles', ticker, CAST(published_at AS DATE) FROM stg_news_articles
    UNION ALL SELECT 'silver_stock_prices', ticker, date FROM silver_stock_prices
    UNION ALL SELECT 'silver_news_articles', ticker, published_date FROM silver_news_articles
    UNION ALL SELECT 'gold_daily_stock_summary', ticker, date FROM gold_daily_stock_summary
    UNION ALL SELECT 'gold_ticker_performance', ticker, date FROM gold_ticker_performance
    UNION ALL SELECT 'gold_news_volume', ticker, date FROM gold_news_volume
) USING (model)
GROUP BY model, layer
