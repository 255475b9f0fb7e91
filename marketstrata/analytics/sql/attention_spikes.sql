-- uses: gold_news_volume
SELECT *, 30 * article_count / nullif(prior_articles, 0) AS lift
FROM (
    SELECT ticker, date, article_count,
           (SELECT count(*) FROM silver_news_articles AS earlier
            WHERE earlier.ticker = today.ticker AND published_date BETWEEN date - 30 AND date - 1) AS prior_articles
    FROM gold_news_volume AS today
    WHERE date IS NOT NULL AND article_count >= 3
)
WHERE 30 * article_count >= 4 * prior_articles
