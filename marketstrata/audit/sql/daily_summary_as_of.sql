-- uses: bar_versions, article_versions
SELECT as_of, ticker, date, close, volume,
       (SELECT count(*) FROM article_versions AS article
        WHERE article.ticker = bar.ticker AND article.published_date = bar.date AND readable
          AND article.ingested_at < as_of AND coalesce(article.superseded_at >= as_of, true)) AS news_article_count,
       ingested_at
FROM (SELECT *, unnest([DATE '2025-04-01', DATE '2025-07-01', DATE '2025-10-01']) AS as_of FROM bar_versions) AS bar
WHERE traded AND ingested_at < as_of AND coalesce(superseded_at >= as_of, true)
