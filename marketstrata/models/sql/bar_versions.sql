-- uses: stg_stock_prices
-- Every version of every bar, with the stamp of the version that took its place.
SELECT *,
       volume > 0 AND close IS NOT NULL AS traded,
       CAST(round(CAST((close - open) / nullif(open, 0) * 100 AS DECIMAL(38, 10)), 4) AS DOUBLE) AS daily_return_pct,
       CAST(round(CAST(high - low AS DECIMAL(38, 10)), 4) AS DOUBLE) AS price_range,
       lead(ingested_at) OVER (
           PARTITION BY ticker, date
           ORDER BY ingested_at, volume, close NULLS FIRST, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST
       ) AS superseded_at
FROM (
    SELECT * REPLACE (
        CASE WHEN isfinite(open) THEN open END AS open,
        CASE WHEN isfinite(high) THEN high END AS high,
        CASE WHEN isfinite(low) THEN low END AS low,
        CASE WHEN isfinite(close) THEN close END AS close)
    FROM stg_stock_prices
)
