-- uses: price_fetch_errors, news_fetch_errors
SELECT feed, run_date, ticker,
       count(*) OVER request AS attempts, count(kind) OVER request AS failures, attempts > failures AS recovered,
       answer_id, fetched_at AS failed_at, kind, message
FROM (
    SELECT 'prices' AS feed, run_date, ticker, fetch_id AS answer_id, fetched_at, kind, message
    FROM price_fetches LEFT JOIN price_fetch_errors USING (fetch_id, run_date, ticker)
    UNION ALL
    SELECT 'news', run_date, ticker, response_id, fetched_at, kind, message
    FROM news_responses LEFT JOIN news_fetch_errors USING (response_id, run_date, ticker)
)
WINDOW request AS (PARTITION BY feed, run_date, ticker)
QUALIFY kind IS NOT NULL AND row_number() OVER (request ORDER BY kind IS NULL, fetched_at DESC, answer_id DESC) = 1
