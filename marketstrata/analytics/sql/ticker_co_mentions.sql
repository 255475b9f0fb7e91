-- uses: silver_news_articles
WITH mentions AS (
    SELECT ticker, url, count(*) OVER (PARTITION BY ticker) AS urls
    FROM silver_news_articles
    WHERE url <> ''
    GROUP BY ticker, url
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS shared_urls,
       shared_urls / (a.urls + b.urls - shared_urls) AS jaccard
FROM mentions AS a JOIN mentions AS b ON a.url = b.url AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker, a.urls, b.urls
