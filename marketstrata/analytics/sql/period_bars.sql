-- uses: silver_stock_prices
SELECT ticker, period, CAST(date_trunc(period, date) AS DATE) AS period_start, count(*) AS bars,
       first(open ORDER BY date) AS open, max(high) AS high, min(low) AS low, last(close ORDER BY date) AS close,
       CAST(sum(volume) AS BIGINT) AS volume
FROM (SELECT *, unnest(['week', 'month']) AS period FROM silver_stock_prices)
GROUP BY ALL
