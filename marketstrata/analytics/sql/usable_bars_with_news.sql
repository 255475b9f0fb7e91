-- uses: usable_bars, gold_news_volume
SELECT usable_bars.*, coalesce(article_count, 0) AS news
FROM usable_bars LEFT JOIN gold_news_volume USING (ticker, date)
