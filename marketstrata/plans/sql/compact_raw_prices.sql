SELECT *
FROM (
    SELECT * REPLACE (
        CASE WHEN isfinite(open) THEN open END AS open,
        CASE WHEN isfinite(high) THEN high END AS high,
        CASE WHEN isfinite(low) THEN low END AS low,
        CASE WHEN isfinite(close) THEN close END AS close)
    FROM raw_stock_prices
)
QUALIFY row_number() OVER (
    PARTITION BY ticker, CAST(epoch_ms(date) AS DATE)
    ORDER BY ingested_at DESC, volume DESC, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
             low DESC NULLS LAST, date DESC
) = 1
