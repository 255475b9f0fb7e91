-- uses: silver_stock_prices, price_restatements
SELECT bar.ticker, date, close, count(ratio) AS missed_restatements, coalesce(product(ratio), 1) AS factor,
       close * factor AS adjusted_close
FROM silver_stock_prices AS bar
LEFT JOIN price_restatements AS missed ON missed.ticker = bar.ticker AND missed.ingested_at > bar.ingested_at
GROUP BY bar.ticker, date, close
