-- uses: silver_stock_prices
WITH falls AS (
    SELECT *, CAST(round(CAST((peak - close) / peak * 100 AS DECIMAL(38, 10)), 4) AS DOUBLE) AS drawdown
    FROM (SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak
          FROM silver_stock_prices WHERE close > 0)
)
SELECT ticker, worst.drawdown AS max_drawdown_pct,
       min(bar.date) FILTER (worst.drawdown > 0 AND bar.close = worst.peak) AS peak_date,
       min(worst.date) FILTER (worst.drawdown > 0) AS trough_date,
       min(bar.date) FILTER (worst.drawdown > 0 AND bar.date > worst.date AND bar.close >= worst.peak) AS recovery_date
FROM (SELECT DISTINCT ON (ticker) * FROM falls ORDER BY drawdown DESC, date) AS worst
JOIN falls AS bar USING (ticker)
GROUP BY ticker, worst.drawdown
