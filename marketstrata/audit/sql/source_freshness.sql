-- uses: stg_stock_prices, stg_news_articles
WITH loads AS (
    SELECT ticker, feed, max(ingested_at) AS last_ingested_at, max(date) AS last_data_date,
           (epoch_us(max(last_ingested_at) OVER (PARTITION BY feed)) - epoch_us(last_ingested_at)) / 3600000000
               AS hours_behind
    FROM (
        SELECT ticker, 'prices' AS feed, date, ingested_at FROM stg_stock_prices
        UNION ALL
        SELECT ticker, 'news', CAST(published_at AS DATE), ingested_at FROM stg_news_articles
    )
    GROUP BY ticker, feed
)
SELECT *, hours_behind IS NULL OR hours_behind > 24 AS stale
FROM (SELECT ticker, unnest(['prices', 'news']) AS feed FROM ticker_universe)
LEFT JOIN loads USING (ticker, feed)
