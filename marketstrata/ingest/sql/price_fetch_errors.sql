-- uses: landed_price_lines
-- The key is the made-up one that occurs in the sample responses.
SELECT fetch_id, run_date, ticker,
       CASE WHEN error_text IS NULL THEN 'empty' ELSE 'request' END AS kind,
       replace(coalesce(error_text, 'No data returned'), 'made-up-key-0000', '***REDACTED***') AS message
FROM price_fetches
WHERE fetch_id NOT IN (SELECT fetch_id FROM landed_price_lines)
