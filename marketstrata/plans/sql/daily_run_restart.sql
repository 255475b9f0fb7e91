-- uses: daily_run
SELECT ticker, coalesce(bars, 0) AS summary_rows, coalesce(bars, 0) AS performance_rows,
       coalesce(days, 0) AS news_days, CAST(coalesce(written, 0) AS BIGINT) AS articles,
       last_date, last_close, last_avg_close_30d
FROM (
    SELECT ticker, count(*) AS bars, max(date) AS last_date, arg_max(close, date) AS last_close,
           arg_max(avg_close_30d, date) AS last_avg_close_30d
    FROM daily_run
    GROUP BY ticker
)
FULL JOIN (
    SELECT ticker, count(*) AS days, sum(article_count) AS written FROM gold_news_volume GROUP BY ticker
) USING (ticker)
