-- uses: article_versions
SELECT ticker, source, title, description, url,
       epoch_us(published_at) AS published_at, epoch_us(ingested_at) AS ingested_at
FROM article_versions
WHERE superseded_at IS NULL
