-- uses: silver_stock_prices
WITH month_ends AS (
    SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(close, date) AS close
    FROM silver_stock_prices
    WHERE close > 0
    GROUP BY ALL
)
SELECT later.month, later.ticker, later.close AS month_close,
       CAST(round(CAST((later.close - earlier.close) / earlier.close * 100 AS DECIMAL(38, 10)), 4) AS DOUBLE)
           AS return_pct,
       rank() OVER (PARTITION BY later.month ORDER BY return_pct DESC) AS return_rank,
       count(*) OVER (PARTITION BY later.month) AS tickers_ranked
FROM month_ends AS later
JOIN month_ends AS earlier ON later.ticker = earlier.ticker AND later.month = earlier.month + INTERVAL 1 MONTH
