-- uses: usable_bars
SELECT date, board,
       CAST(row_number() OVER (PARTITION BY date, board ORDER BY merit DESC, ticker) AS INTEGER) AS position,
       ticker, daily_return_pct, volume
FROM (
    SELECT *, 'gainers' AS board, daily_return_pct AS merit FROM usable_bars WHERE daily_return_pct > 0
    UNION ALL SELECT *, 'losers', -daily_return_pct FROM usable_bars WHERE daily_return_pct < 0
    UNION ALL SELECT *, 'most_active', volume FROM usable_bars
)
QUALIFY position <= 10
