-- uses: silver_stock_prices, silver_news_articles
SELECT bar.* EXCLUDE (ingested_at),
       (SELECT count(*) FROM silver_news_articles AS article
        WHERE article.ticker = bar.ticker AND article.published_date = bar.date) AS news_article_count,
       bar.ingested_at
FROM silver_stock_prices AS bar
