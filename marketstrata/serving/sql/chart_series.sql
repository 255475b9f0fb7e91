-- uses: gold_daily_stock_summary, gold_ticker_performance
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY date) AS INTEGER) AS position,
       date, summary.close, avg_close_7d, avg_close_30d, news_article_count
FROM gold_daily_stock_summary AS summary JOIN gold_ticker_performance USING (ticker, date)
