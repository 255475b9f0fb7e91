-- uses: bars_at_cutoff, articles_at_cutoff, gold_daily_stock_summary
WITH earlier AS (
    SELECT *, (SELECT count(*) FROM articles_at_cutoff AS article
               WHERE article.ticker = bar.ticker AND article.published_date = bar.date) AS news_article_count
    FROM bars_at_cutoff AS bar
)
SELECT ticker, date,
       CASE WHEN earlier.close IS NULL THEN 'insert' WHEN later.close IS NULL THEN 'delete' ELSE 'update' END AS change,
       earlier.close AS old_close, later.close AS new_close,
       earlier.news_article_count AS old_news_count, later.news_article_count AS new_news_count
FROM earlier FULL JOIN gold_daily_stock_summary AS later USING (ticker, date)
WHERE (earlier.open, earlier.high, earlier.low, earlier.close, earlier.volume, earlier.news_article_count)
      IS DISTINCT FROM (later.open, later.high, later.low, later.close, later.volume, later.news_article_count)
