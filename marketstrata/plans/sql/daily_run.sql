-- uses: raw_prices_after_load as raw_stock_prices, raw_news_after_load as raw_news_articles, model_tests, rule_results
SELECT summary.*, avg_close_7d, avg_close_30d, total_volume_7d, avg_daily_return_7d,
       (SELECT bool_and(passed) FROM model_tests) AND (SELECT bool_and(success) FROM rule_results) AS run_ok
FROM gold_daily_stock_summary AS summary JOIN gold_ticker_performance USING (ticker, date)
