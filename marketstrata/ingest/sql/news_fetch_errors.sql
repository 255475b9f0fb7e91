-- uses: landed_responses
-- The key is the made-up one that occurs in the sample responses.
SELECT response_id, run_date, ticker, kind,
       replace(coalesce(error_text, json_extract_string(document, '$.message'), 'unknown'),
               'made-up-key-0000', '***REDACTED***') AS message
FROM landed_responses
WHERE kind IS NOT NULL
