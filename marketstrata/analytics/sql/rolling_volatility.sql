-- uses: usable_bars
SELECT ticker, date, count(*) OVER frame AS bars, stddev_samp(daily_return_pct) OVER frame AS return_stddev_30d,
       avg((high - low) / close * 100) FILTER (high >= low) OVER frame AS avg_range_pct_30d
FROM usable_bars
WINDOW frame AS (PARTITION BY ticker ORDER BY date ROWS 29 PRECEDING)
