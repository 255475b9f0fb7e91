-- uses: silver_news_articles
SELECT *, articles / sum(articles) OVER (PARTITION BY month) AS share,
       rank() OVER (PARTITION BY month ORDER BY articles DESC) AS source_rank
FROM (
    SELECT CAST(date_trunc('month', published_date) AS DATE) AS month, source, count(*) AS articles,
           count(DISTINCT ticker) AS tickers
    FROM silver_news_articles
    WHERE published_date IS NOT NULL
    GROUP BY ALL
)
