-- uses: gold_daily_stock_summary
SELECT * FROM gold_daily_stock_summary
