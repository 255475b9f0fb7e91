-- uses: landed_answers
WITH outcomes AS (
    SELECT feed, run_date, ticker, count(ok) AS attempts, coalesce(bool_or(ok), false) AS succeeded
    FROM (
        SELECT feed, run_date, unnest((SELECT list(ticker) FROM ticker_universe)) AS ticker
        FROM (SELECT DISTINCT feed, run_date FROM landed_answers)
    )
    LEFT JOIN landed_answers USING (feed, run_date, ticker)
    GROUP BY ALL
)
SELECT feed, run_date, ticker, attempts, if(attempts = 0, 'not_requested', 'failed') AS reason,
       NOT bool_or(succeeded) OVER (PARTITION BY feed, run_date) AS all_failed
FROM outcomes
QUALIFY NOT succeeded
