-- uses: bars_at_cutoff, silver_stock_prices
SELECT ticker, date,
       CASE
           WHEN earlier.ingested_at IS NULL THEN 'insert'
           WHEN later.ingested_at IS NULL THEN 'delete'
           WHEN earlier.ingested_at <> later.ingested_at THEN 'update'
           ELSE 'keep'
       END AS change,
       later.open, later.high, later.low, later.close, later.volume, later.ingested_at
FROM bars_at_cutoff AS earlier FULL JOIN silver_stock_prices AS later USING (ticker, date)
