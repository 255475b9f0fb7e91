-- uses: article_versions
SELECT * FROM article_versions
WHERE readable AND ingested_at < '2025-11-01' AND coalesce(superseded_at >= '2025-11-01', true)
