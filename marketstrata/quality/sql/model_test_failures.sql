-- uses: gold_daily_stock_summary, gold_ticker_performance, gold_news_volume
WITH model_rows AS (
    SELECT 'silver_stock_prices' AS model, ticker, date, close FROM silver_stock_prices
    UNION ALL BY NAME
    SELECT 'silver_news_articles' AS model, ticker, published_date AS date, title, url FROM silver_news_articles
    UNION ALL BY NAME
    SELECT 'gold_daily_stock_summary' AS model, ticker, date, close FROM gold_daily_stock_summary
    UNION ALL BY NAME
    SELECT 'gold_ticker_performance' AS model, ticker, date, close FROM gold_ticker_performance
    UNION ALL BY NAME
    SELECT 'gold_news_volume' AS model, ticker, date FROM gold_news_volume
), failures AS (
    -- A fresh build can fail only these tests.
    SELECT *, 'not_null' AS test, 'url' AS column_name
    FROM model_rows WHERE model = 'silver_news_articles' AND url IS NULL
    UNION ALL
    SELECT *, 'not_null', 'date' FROM model_rows WHERE model = 'gold_news_volume' AND date IS NULL
    UNION ALL
    SELECT *, 'positive_close', 'close' FROM model_rows WHERE model = 'gold_daily_stock_summary' AND close <= 0
    UNION ALL
    SELECT *, 'accepted_values', 'ticker'
    FROM model_rows ANTI JOIN ticker_universe USING (ticker) WHERE model LIKE 'gold%'
)
SELECT model, test, column_name, ticker, date, close, title, CAST(1 AS BIGINT) AS num_records FROM failures
