-- uses: silver_stock_prices
SELECT ticker, date, open, high, low, close, volume,
       CAST(row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS INTEGER) AS age_bars,
       date >= DATE '2025-12-01' - 30 AS within_30_days
FROM silver_stock_prices
WHERE date < DATE '2025-12-01'
QUALIFY age_bars <= 30
