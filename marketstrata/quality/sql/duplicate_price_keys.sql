-- uses: bar_versions
SELECT ticker, date, count(*) AS num_records, count(DISTINCT ingested_at) AS num_loads,
       count(DISTINCT (open, high, low, close, volume)) AS num_variants
FROM bar_versions
GROUP BY ALL
HAVING num_records > 1
