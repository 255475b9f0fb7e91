-- uses: gold_daily_stock_summary
SELECT ticker, date, close, previous_close, close - previous_close AS price_delta,
       price_delta / nullif(previous_close, 0) * 100 AS percent_delta, volume, price_range, news_article_count
FROM (
    SELECT *, coalesce(lag(close) OVER (PARTITION BY ticker ORDER BY date), close) AS previous_close
    FROM gold_daily_stock_summary
    QUALIFY date = max(date) OVER (PARTITION BY ticker)
)
