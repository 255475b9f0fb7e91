-- uses: silver_news_articles
SELECT *, CAST(row_number() OVER (
           PARTITION BY ticker
           ORDER BY published_at DESC NULLS FIRST, url NULLS LAST, title NULLS LAST, source NULLS LAST,
                    description NULLS LAST
       ) AS INTEGER) AS position
FROM silver_news_articles
QUALIFY position <= 10
