-- uses: gold_daily_stock_summary
SELECT CAST(row_number() OVER (ORDER BY date DESC) AS INTEGER) AS position, * EXCLUDE (ticker, ingested_at)
FROM gold_daily_stock_summary
WHERE ticker = (SELECT min(ticker) FROM silver_stock_prices)
