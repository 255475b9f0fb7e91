-- uses: silver_stock_prices
WITH expected AS (
    SELECT ticker, session_date AS date
    FROM (SELECT ticker, min(date) AS first_bar, max(date) AS last_bar FROM silver_stock_prices GROUP BY ticker)
    JOIN market_calendar ON session_date BETWEEN first_bar AND last_bar
), found AS (
    SELECT ticker, date, traded, count(*) FILTER (traded) OVER (PARTITION BY ticker ORDER BY date) AS bars_before
    FROM expected LEFT JOIN (SELECT * FROM bar_versions WHERE superseded_at IS NULL) USING (ticker, date)
)
SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS sessions,
       count(*) FILTER (traded IS NULL) AS never_loaded
FROM found
WHERE traded IS NOT true
GROUP BY ticker, bars_before
