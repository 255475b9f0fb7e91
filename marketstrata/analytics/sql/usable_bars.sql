-- uses: silver_stock_prices
SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS bar_no,
       CAST(avg(CAST(daily_return_pct AS DECIMAL(9, 4))) OVER (PARTITION BY date) AS DOUBLE) AS market_return
FROM silver_stock_prices
WHERE close > 0 AND daily_return_pct BETWEEN -50 AND 50
