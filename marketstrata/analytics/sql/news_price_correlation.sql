-- uses: usable_bars_with_news
SELECT bar.ticker, CAST(places AS INTEGER) AS lag, count(paired.date) AS pairs,
       CASE WHEN pairs >= 3 THEN nullif(corr(bar.news, paired.daily_return_pct), 'NaN') END AS corr_return,
       CASE WHEN pairs >= 3 THEN nullif(corr(bar.news, abs(paired.daily_return_pct)), 'NaN') END AS corr_abs_return,
       CASE WHEN pairs >= 3 THEN nullif(corr(bar.news, paired.volume), 'NaN') END AS corr_volume
FROM (SELECT *, unnest(range(-2, 3)) AS places FROM usable_bars_with_news) AS bar
LEFT JOIN usable_bars AS paired ON paired.ticker = bar.ticker AND paired.bar_no = bar.bar_no + places
GROUP BY bar.ticker, places
