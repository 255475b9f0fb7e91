-- uses: landed_articles
SELECT response_id, article_no, ticker,
       if(json_exists(article, '$.source.name'), json_extract_string(article, '$.source.name'), 'Unknown') AS source,
       if(json_exists(article, '$.title'), json_extract_string(article, '$.title'), '') AS title,
       if(json_exists(article, '$.description'), json_extract_string(article, '$.description'), '') AS description,
       if(json_exists(article, '$.url'), json_extract_string(article, '$.url'), '') AS url,
       CASE
           WHEN regexp_matches(stamp, ':\d\d(\.\d+)?(Z|[+-][\d:]+)$') THEN epoch_us(TRY_CAST(stamp AS TIMESTAMPTZ))
           WHEN regexp_matches(stamp, ':\d\d(\.\d+)?$') THEN epoch_us(TRY_CAST(stamp AS TIMESTAMP))
       END AS published_at,
       epoch_us(fetched_at) AS ingested_at
FROM (SELECT *, json_extract_string(article, '$.publishedAt') AS stamp FROM landed_articles)
