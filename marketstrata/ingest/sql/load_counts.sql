-- uses: landed_answers
SELECT feed, run_date, if(ticker IS NULL, 'run', 'ticker') AS level, ticker, count(*) AS answers,
       count(*) FILTER (yielded > 0) AS productive_answers, CAST(sum(yielded) AS BIGINT) AS rows_loaded
FROM landed_answers
GROUP BY feed, run_date, ROLLUP (ticker)
