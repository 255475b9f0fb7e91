-- uses: daily_run
SELECT daily_run.*, sources,
       (SELECT count(*) FROM stg_stock_prices AS raw
        WHERE raw.ticker = daily_run.ticker AND raw.date = daily_run.date) AS raw_versions,
       (SELECT count(*) FROM stg_news_articles AS raw WHERE raw.ticker = daily_run.ticker) AS raw_articles
FROM daily_run LEFT JOIN gold_news_volume USING (ticker, date)
