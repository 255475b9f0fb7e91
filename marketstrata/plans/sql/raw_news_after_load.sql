-- uses: ingest_news_articles
SELECT * FROM raw_news_articles UNION ALL BY NAME SELECT * FROM ingest_news_articles
