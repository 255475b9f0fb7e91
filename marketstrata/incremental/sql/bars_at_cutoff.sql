-- uses: bar_versions
SELECT * FROM bar_versions
WHERE traded AND ingested_at < '2025-11-01' AND coalesce(superseded_at >= '2025-11-01', true)
