SELECT * REPLACE (make_timestamp(published_at) AS published_at, make_timestamp(ingested_at) AS ingested_at)
FROM raw_news_articles
