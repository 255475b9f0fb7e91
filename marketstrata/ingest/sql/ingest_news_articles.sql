-- uses: loaded_articles
SELECT * EXCLUDE (response_id, article_no) FROM loaded_articles
