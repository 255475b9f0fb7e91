-- uses: bar_versions
WITH loads AS (
    SELECT *, (open, high, low, close, volume) IS DISTINCT FROM lag((open, high, low, close, volume))
                  OVER (PARTITION BY ticker, date ORDER BY ingested_at) AS changed
    FROM bar_versions
    WHERE superseded_at IS DISTINCT FROM ingested_at
), numbered AS (
    SELECT *,
           CAST(count(*) FILTER (changed) OVER (PARTITION BY ticker, date ORDER BY ingested_at) AS INTEGER) AS revision
    FROM loads
)
SELECT ticker, date, revision, open, high, low, close, volume, count(*) AS loads, min(ingested_at) AS valid_from,
       last(superseded_at ORDER BY ingested_at) AS valid_to
FROM numbered
GROUP BY ALL
