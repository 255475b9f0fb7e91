-- uses: silver_stock_prices, article_versions
SELECT feed, ticker, count(*) AS raw_rows, count(superseded_at) AS superseded,
       count(*) FILTER (superseded_at IS NULL AND NOT good) AS rejected,
       count(*) FILTER (superseded_at IS NULL AND good) AS silver_rows,
       count(*) FILTER (superseded_at IS NULL AND good AND bar.close IS NOT NULL) AS in_summary
FROM (
    SELECT 'prices' AS feed, ticker, date, superseded_at, traded AS good FROM bar_versions
    UNION ALL
    SELECT 'news', ticker, published_date, superseded_at, readable FROM article_versions
)
LEFT JOIN silver_stock_prices AS bar USING (ticker, date)
GROUP BY feed, ticker
