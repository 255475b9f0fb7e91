-- uses: silver_stock_prices, newest_ten_articles
SELECT position, published_date, source, title, description, url
FROM newest_ten_articles
WHERE ticker = (SELECT min(ticker) FROM silver_stock_prices)
