-- uses: silver_news_articles
SELECT ticker, published_date AS date, count(*) AS article_count,
       coalesce(string_agg(DISTINCT source, ', ' ORDER BY source), '') AS sources,
       min(published_at) AS earliest_article, max(published_at) AS latest_article
FROM silver_news_articles
GROUP BY ALL
