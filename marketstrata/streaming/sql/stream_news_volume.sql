-- uses: gold_news_volume
SELECT * FROM gold_news_volume
