-- uses: landed_responses
SELECT *
FROM (
    SELECT response_id, run_date, ticker, fetched_at, unnest(articles) AS article,
           CAST(generate_subscripts(articles, 1) AS INTEGER) AS article_no
    FROM (SELECT *, json_extract(document, '$.articles[*]') AS articles FROM landed_responses WHERE kind IS NULL)
)
WHERE json_type(article) = 'OBJECT'
