-- uses: stg_news_articles
WITH paused AS (
    SELECT ticker, url, published_at,
           published_at > lag(published_at) OVER (PARTITION BY ticker ORDER BY published_at) + INTERVAL 6 HOUR AS starts
    FROM stg_news_articles
    WHERE url IS NOT NULL AND published_at IS NOT NULL
)
SELECT ticker, min(published_at) AS first_published, max(published_at) AS last_published,
       count(DISTINCT url) AS articles
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY ticker ORDER BY published_at) AS run FROM paused)
GROUP BY ticker, run
HAVING articles >= 3
