-- uses: usable_bars
SELECT ticker, count(*) AS bars,
       CASE WHEN count(DISTINCT market_return) > 1 THEN regr_slope(daily_return_pct, market_return) END AS beta,
       CASE WHEN beta IS NOT NULL THEN regr_intercept(daily_return_pct, market_return) END AS alpha,
       CASE WHEN beta IS NOT NULL AND count(DISTINCT daily_return_pct) > 1
            THEN corr(daily_return_pct, market_return) END AS correlation
FROM usable_bars
GROUP BY ticker
HAVING bars >= 30
