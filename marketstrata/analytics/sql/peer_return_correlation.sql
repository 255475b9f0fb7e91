-- uses: usable_bars, ticker_co_mentions
SELECT ticker_a, ticker_b, shared_urls, count(b.date) AS common_days,
       CASE WHEN common_days >= 3 THEN nullif(corr(a.daily_return_pct, b.daily_return_pct), 'NaN') END AS correlation
FROM ticker_co_mentions
LEFT JOIN usable_bars AS a ON a.ticker = ticker_a
LEFT JOIN usable_bars AS b ON b.ticker = ticker_b AND b.date = a.date
WHERE shared_urls >= 2
GROUP BY ticker_a, ticker_b, shared_urls
