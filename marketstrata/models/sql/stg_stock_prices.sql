SELECT ticker, CAST(epoch_ms(date) AS DATE) AS date, open, high, low, close, volume,
       make_timestamp(ingested_at) AS ingested_at
FROM raw_stock_prices
