-- uses: gold_ticker_performance
SELECT CAST(row_number() OVER (ORDER BY date DESC) AS INTEGER) AS position,
       date, close, avg_close_7d, avg_close_30d, avg_daily_return_7d
FROM gold_ticker_performance
WHERE ticker = (SELECT min(ticker) FROM silver_stock_prices)
