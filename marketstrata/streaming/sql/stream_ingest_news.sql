-- uses: loaded_articles
SELECT * FROM loaded_articles
