SELECT *
FROM (
    SELECT ticker, company, '"' || company || '" AND stock' AS search_phrase,
           ticker IN (SELECT ticker FROM raw_stock_prices) AS has_prices,
           ticker IN (SELECT ticker FROM raw_news_articles) AS has_news
    FROM ticker_universe
)
WHERE NOT (has_prices AND has_news)
