-- uses: silver_news_articles
SELECT ticker, session_date, count(*) AS article_count, count(*) FILTER (published_at < opens_at) AS before_open,
       article_count - before_open AS during_session,
       count(*) FILTER (published_date < session_date) AS from_earlier_days
FROM (
    SELECT *, (SELECT min(session_date) FROM market_calendar WHERE closes_at >= published_at) AS session_date
    FROM silver_news_articles
)
JOIN market_calendar USING (session_date)
GROUP BY ticker, session_date
