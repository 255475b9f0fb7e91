-- uses: gold_ticker_performance
SELECT ticker, date, if(avg_close_7d > avg_close_30d, 'up', 'down') AS direction, close, avg_close_7d, avg_close_30d
FROM (SELECT * FROM gold_ticker_performance QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date) >= 30)
WHERE avg_close_7d <> avg_close_30d
QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY date)
