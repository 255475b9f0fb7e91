-- uses: silver_stock_prices
SELECT ticker, date, close FROM silver_stock_prices WHERE close <= 0
