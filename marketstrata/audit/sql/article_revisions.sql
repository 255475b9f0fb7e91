-- uses: stg_news_articles
SELECT ticker, url,
       CASE WHEN newest = '[Removed]' THEN 'retracted'
            WHEN coalesce(trim(newest, ' '), '') = '' THEN 'blanked'
            ELSE 'edited' END AS status,
       trim(oldest, ' ') AS first_title, trim(newest, ' ') AS last_title, loads, first_seen, last_seen
FROM (
    SELECT ticker, url,
           first(title ORDER BY ingested_at, published_at NULLS FIRST, title NULLS FIRST) AS oldest,
           last(title ORDER BY ingested_at, published_at NULLS FIRST, title NULLS FIRST) AS newest,
           count(DISTINCT ingested_at) AS loads, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
    FROM stg_news_articles
    WHERE url <> ''
    GROUP BY ticker, url
)
WHERE first_title IS DISTINCT FROM last_title
