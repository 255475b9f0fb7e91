-- uses: ticker_co_mentions
WITH RECURSIVE links AS (
    SELECT unnest([ticker_a, ticker_b]) AS one, unnest([ticker_b, ticker_a]) AS other
    FROM ticker_co_mentions
    WHERE shared_urls >= 3
), reachable (ticker, reached) AS (
    SELECT DISTINCT ticker, ticker FROM silver_news_articles
    UNION
    SELECT ticker, other FROM reachable JOIN links ON reached = one
)
SELECT ticker, min(reached) AS group_ticker, count(*) AS group_size FROM reachable GROUP BY ticker
