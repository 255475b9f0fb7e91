-- uses: available_tickers, headline_tiles, chart_series, article_feed
SELECT ticker, section, position, date, text, close, avg_close_7d, avg_close_30d, news_article_count
FROM (
    SELECT 'selector' AS section, ticker, position, ticker AS text FROM available_tickers
    UNION ALL BY NAME
    SELECT 'tile' AS section, ticker, date, unnest([1, 2, 3, 4, 5]) AS position,
           unnest([close_text, delta_text, volume_text, range_text, news_text]) AS text
    FROM headline_tiles JOIN headline_metrics USING (ticker)
    UNION ALL BY NAME
    SELECT 'chart' AS section, * FROM chart_series
    UNION ALL BY NAME
    SELECT 'article' AS section, ticker, position,
           concat('### [', title_html, '](', url_html, ')', chr(10),
                  '**Source:** *', source_html, '* | **Published:** *', date_text, '*', chr(10),
                  description_html) AS text
    FROM article_feed SEMI JOIN available_tickers USING (ticker)
)
