-- uses: silver_stock_prices, silver_news_articles
SELECT ticker, max(company) AS company, count(company) > 0 AS tracked, count(date) AS bars,
       min(date) AS first_date, max(date) AS last_date, count(title) AS articles
FROM (
    SELECT ticker, company FROM ticker_universe
    UNION ALL BY NAME SELECT ticker, date FROM silver_stock_prices
    UNION ALL BY NAME SELECT ticker, title FROM silver_news_articles
)
GROUP BY ticker
