WITH cells AS (
    SELECT 'raw_stock_prices' AS table_name, *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_stock_prices)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_news_articles', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_news_articles)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), measured AS (
    SELECT *, if(column_name IN ('ticker', 'source', 'title', 'description', 'url'),
                 length(cell), TRY_CAST(cell AS DOUBLE)) AS magnitude
    FROM cells
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (NOT isfinite(magnitude)) AS non_finite_count,
       count(DISTINCT cell) FILTER (isfinite(magnitude)) AS distinct_count,
       min(magnitude) FILTER (isfinite(magnitude)) AS min_value,
       max(magnitude) FILTER (isfinite(magnitude)) AS max_value
FROM measured
GROUP BY ALL
