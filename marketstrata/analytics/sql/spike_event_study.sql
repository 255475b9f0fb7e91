-- uses: usable_bars, attention_spikes
WITH marked AS (
    SELECT DISTINCT bar.ticker, min(bar_no) AS bar_no
    FROM attention_spikes AS spike
    JOIN usable_bars AS bar ON bar.ticker = spike.ticker AND bar.date BETWEEN spike.date AND spike.date + 7
    GROUP BY bar.ticker, spike.date
)
SELECT CAST(bar.bar_no - marked.bar_no AS INTEGER) AS bar_offset, count(*) AS events,
       avg(daily_return_pct - market_return) AS mean_excess_return,
       avg(abs(daily_return_pct - market_return)) AS mean_abs_excess_return
FROM marked JOIN usable_bars AS bar ON bar.ticker = marked.ticker AND abs(bar.bar_no - marked.bar_no) <= 5
GROUP BY ALL
