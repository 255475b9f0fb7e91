-- uses: silver_stock_prices, gold_news_volume
SELECT CAST(row_number() OVER (ORDER BY date DESC NULLS FIRST) AS INTEGER) AS position, date, article_count, sources
FROM gold_news_volume
WHERE ticker = (SELECT min(ticker) FROM silver_stock_prices)
