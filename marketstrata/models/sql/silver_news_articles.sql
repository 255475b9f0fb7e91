-- uses: article_versions
SELECT ticker, trim(source, ' ') AS source, trim(title, ' ') AS title, trim(description, ' ') AS description,
       trim(url, ' ') AS url, published_at, ingested_at, published_date
FROM article_versions
WHERE superseded_at IS NULL AND readable
