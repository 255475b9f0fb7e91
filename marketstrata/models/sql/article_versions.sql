-- uses: stg_news_articles
-- Every version of every article, with the stamp of the version that took its place.
SELECT *,
       coalesce(trim(title, ' ') <> '' AND title <> '[Removed]', false) AS readable,
       CAST(published_at AS DATE) AS published_date,
       lead(ingested_at) OVER (
           PARTITION BY ticker, url
           ORDER BY ingested_at, published_at NULLS FIRST, title NULLS FIRST, source NULLS FIRST,
                    description NULLS FIRST
       ) AS superseded_at
FROM stg_news_articles
