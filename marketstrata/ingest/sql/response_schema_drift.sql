-- uses: landed_articles
WITH fields AS (
    SELECT run_date, article,
           unnest(list_distinct(json_keys(article) || ['source', 'title', 'description', 'url', 'publishedAt']))
               AS field
    FROM landed_articles
), typed AS (
    SELECT run_date, field,
           regexp_replace(coalesce(lower(json_type(article, '$."' || field || '"')), 'absent'),
                          'u?bigint|double', 'number')
               .replace('varchar', 'string') AS json_type
    FROM fields
)
SELECT run_date, field, json_type, count(*) AS articles,
       CASE
           WHEN field NOT IN ('source', 'title', 'description', 'url', 'publishedAt') THEN 'unused'
           WHEN json_type IN ('absent', 'null') THEN 'missing'
           WHEN json_type = if(field = 'source', 'object', 'string') THEN 'ok'
           ELSE 'wrong_type'
       END AS status
FROM typed
GROUP BY run_date, field, json_type
