-- uses: landed_price_lines
SELECT fetch_id, line_no, epoch_ms(wall_clock) AS date, ticker,
       TRY_CAST(nullif(fields[2], 'NaN') AS DOUBLE) AS open,
       TRY_CAST(nullif(fields[3], 'NaN') AS DOUBLE) AS high,
       TRY_CAST(nullif(fields[4], 'NaN') AS DOUBLE) AS low,
       TRY_CAST(nullif(fields[5], 'NaN') AS DOUBLE) AS close,
       volume, epoch_us(fetched_at) AS ingested_at
FROM landed_price_lines
WHERE reason IS NULL
