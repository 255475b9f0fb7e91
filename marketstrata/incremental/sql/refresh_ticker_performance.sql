-- uses: bars_at_cutoff, gold_ticker_performance
WITH earlier AS (
    SELECT ticker, date, close, volume,
           CAST(round(CAST(avg(close) OVER short AS DECIMAL(38, 10)), 4) AS DOUBLE),
           CAST(round(CAST(avg(close) OVER long AS DECIMAL(38, 10)), 4) AS DOUBLE),
           CAST(sum(volume) OVER short AS BIGINT),
           CAST(round(CAST(avg(daily_return_pct) OVER short AS DECIMAL(38, 10)), 4) AS DOUBLE)
    FROM bars_at_cutoff
    WINDOW short AS (PARTITION BY ticker ORDER BY date ROWS 6 PRECEDING),
           long AS (PARTITION BY ticker ORDER BY date ROWS 29 PRECEDING)
)
SELECT ticker, date,
       CASE WHEN earlier.close IS NULL THEN 'insert' WHEN later.close IS NULL THEN 'delete' ELSE 'update' END AS change,
       later.* EXCLUDE (ticker, date)
FROM earlier
FULL JOIN gold_ticker_performance AS later USING (ticker, date)
ANTI JOIN (SELECT * FROM gold_ticker_performance INTERSECT SELECT * FROM earlier) USING (ticker, date)
