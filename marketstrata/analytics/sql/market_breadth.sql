-- uses: usable_bars
SELECT date, count(*) AS tickers, count(*) FILTER (daily_return_pct > 0) AS advancers,
       count(*) FILTER (daily_return_pct < 0) AS decliners, CAST(sum(volume) AS BIGINT) AS total_volume,
       market_return AS mean_return_pct, 100 * product(1 + market_return / 100) OVER (ORDER BY date) AS index_level
FROM usable_bars
GROUP BY date, market_return
