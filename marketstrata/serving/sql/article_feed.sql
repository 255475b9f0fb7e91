-- uses: newest_ten_articles
SELECT ticker, position, strftime(published_date, '%b %d, %Y') AS date_text,
       html[1] AS title_html, html[2] AS source_html, html[3] AS description_html, html[4] AS url_html
FROM (
    SELECT *, [
        replace(coalesce(part, ''), '&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
            .replace('"', '&quot;').replace('''', '&#x27;')
        FOR part IN [title, source, description, url]
    ] AS html
    FROM newest_ten_articles
)
