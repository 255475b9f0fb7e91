-- uses: silver_stock_prices
SELECT * FROM silver_stock_prices
