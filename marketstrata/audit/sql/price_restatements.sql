-- uses: bar_versions
WITH closes AS (
    SELECT ticker, ingested_at, date, max(close) FILTER (close > 0) AS close,
           dense_rank() OVER (PARTITION BY ticker ORDER BY ingested_at) AS load_no
    FROM bar_versions
    GROUP BY ticker, ingested_at, date
)
SELECT later.ticker, later.ingested_at, earlier.ingested_at AS previous_ingested_at,
       count(later.close / earlier.close) AS shared_days, median(later.close / earlier.close) AS ratio
FROM closes AS later
JOIN closes AS earlier
  ON later.ticker = earlier.ticker AND later.date = earlier.date AND later.load_no = earlier.load_no + 1
GROUP BY ALL
HAVING shared_days >= 3 AND ratio NOT BETWEEN 0.999 AND 1.001
