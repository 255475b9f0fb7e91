-- uses: silver_stock_prices
SELECT ticker, date, close,
       list_reduce(closes, lambda past, newest: 2 / 8 * newest + (1 - 2 / 8) * past) AS ema_7,
       list_reduce(closes, lambda past, newest: 2 / 31 * newest + (1 - 2 / 31) * past) AS ema_30
FROM (SELECT *, list(close) OVER (PARTITION BY ticker ORDER BY date) AS closes FROM silver_stock_prices)
