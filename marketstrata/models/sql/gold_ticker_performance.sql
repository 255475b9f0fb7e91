-- uses: silver_stock_prices
SELECT ticker, date, close, volume,
       CAST(round(CAST(avg(close) OVER short AS DECIMAL(38, 10)), 4) AS DOUBLE) AS avg_close_7d,
       CAST(round(CAST(avg(close) OVER long AS DECIMAL(38, 10)), 4) AS DOUBLE) AS avg_close_30d,
       CAST(sum(volume) OVER short AS BIGINT) AS total_volume_7d,
       CAST(round(CAST(avg(daily_return_pct) OVER short AS DECIMAL(38, 10)), 4) AS DOUBLE) AS avg_daily_return_7d
FROM silver_stock_prices
WINDOW short AS (PARTITION BY ticker ORDER BY date ROWS 6 PRECEDING),
       long AS (PARTITION BY ticker ORDER BY date ROWS 29 PRECEDING)
