-- uses: articles_at_cutoff
SELECT coalesce(later.ticker, earlier.ticker) AS ticker, coalesce(later.url, earlier.url) AS raw_url,
       CASE
           WHEN earlier.ingested_at IS NULL THEN 'insert'
           WHEN later.ingested_at IS NULL THEN 'delete'
           WHEN earlier.ingested_at <> later.ingested_at THEN 'update'
           ELSE 'keep'
       END AS change,
       trim(later.source, ' ') AS source, trim(later.title, ' ') AS title, trim(later.description, ' ') AS description,
       later.published_at, later.ingested_at
FROM articles_at_cutoff AS earlier
FULL JOIN (SELECT * FROM article_versions WHERE readable AND superseded_at IS NULL) AS later
    ON earlier.ticker = later.ticker AND earlier.url IS NOT DISTINCT FROM later.url
