-- uses: silver_stock_prices
SELECT ticker, CAST(row_number() OVER (ORDER BY ticker) AS INTEGER) AS position
FROM (
    SELECT ticker FROM silver_stock_prices
    UNION
    SELECT ticker FROM ticker_universe WHERE NOT EXISTS (SELECT 1 FROM silver_stock_prices)
)
