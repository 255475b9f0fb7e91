-- uses: headline_metrics
SELECT ticker,
       '$' || ltrim(signed[1], '+') AS close_text,
       '$' || signed[2] || ' (' || signed[3] || '%)' AS delta_text,
       format('{:,}', volume) AS volume_text,
       '$' || ltrim(signed[4], '+') AS range_text,
       CAST(news_article_count AS VARCHAR) AS news_text
FROM (
    SELECT *, [
        if(figure < 0, '-', '+') || CAST(round(CAST(abs(figure) AS DECIMAL(38, 10)), 2) AS VARCHAR)
        FOR figure IN [close, price_delta, percent_delta, price_range]
    ] AS signed
    FROM headline_metrics
)
