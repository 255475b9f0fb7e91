-- uses: ingest_stock_prices
SELECT * FROM raw_stock_prices UNION ALL BY NAME SELECT * FROM ingest_stock_prices
