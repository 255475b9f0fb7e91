-- uses: gold_ticker_performance
SELECT ticker, date, close, coalesce(lag(close) OVER (PARTITION BY ticker ORDER BY date), close) AS previous_close,
       avg_close_7d, avg_close_30d, total_volume_7d
FROM gold_ticker_performance
QUALIFY date = max(date) OVER (PARTITION BY ticker)
