-- uses: gold_daily_stock_summary, gold_ticker_performance, gold_news_volume
WITH nulls AS (
    SELECT 'silver_stock_prices' AS model, count(*) - count(COLUMNS(['ticker', 'date', 'close']))
    FROM silver_stock_prices
    UNION ALL BY NAME
    SELECT 'silver_news_articles' AS model, count(*) - count(COLUMNS(['ticker', 'title', 'url']))
    FROM silver_news_articles
    UNION ALL BY NAME
    SELECT 'gold_daily_stock_summary' AS model, count(*) - count(COLUMNS(['ticker', 'date', 'close']))
    FROM gold_daily_stock_summary
    UNION ALL BY NAME
    SELECT 'gold_ticker_performance' AS model, count(*) - count(COLUMNS(['ticker', 'date']))
    FROM gold_ticker_performance
    UNION ALL BY NAME
    SELECT 'gold_news_volume' AS model, count(*) - count(COLUMNS(['ticker', 'date', 'article_count']))
    FROM gold_news_volume
), results AS (
    SELECT model, 'not_null' AS test, column_name, failures
    FROM nulls UNPIVOT (failures FOR column_name IN (ticker, date, close, title, url, article_count))
    UNION ALL
    SELECT 'gold_daily_stock_summary', 'accepted_values', 'ticker', count(ticker)
    FROM gold_daily_stock_summary ANTI JOIN ticker_universe USING (ticker)
    UNION ALL
    SELECT 'gold_ticker_performance', 'accepted_values', 'ticker', count(ticker)
    FROM gold_ticker_performance ANTI JOIN ticker_universe USING (ticker)
    UNION ALL
    SELECT 'gold_news_volume', 'accepted_values', 'ticker', count(ticker)
    FROM gold_news_volume ANTI JOIN ticker_universe USING (ticker)
    UNION ALL
    SELECT 'gold_daily_stock_summary', 'positive_close', 'close', count(*)
    FROM gold_daily_stock_summary WHERE close <= 0
    UNION ALL
    SELECT 'gold_daily_stock_summary', 'unique_key', 'ticker,date', count(*)
    FROM (SELECT ticker, date FROM gold_daily_stock_summary GROUP BY ticker, date HAVING count(*) > 1)
)
SELECT *, failures = 0 AS passed FROM results
