-- Every news response with its JSON object, if it is one, and the kind of failure, if any.
SELECT *,
       CASE
           WHEN error_text IS NOT NULL THEN 'request'
           WHEN document IS NULL THEN 'malformed'
           WHEN json_extract_string(document, '$.status') IS DISTINCT FROM 'ok' THEN 'status'
       END AS kind
FROM (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN TRY_CAST(body AS JSON) END AS document
    FROM news_responses
)
