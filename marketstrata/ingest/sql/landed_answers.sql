-- uses: landed_price_lines, landed_articles
-- Every landed answer of both feeds: whether it succeeded, and how many rows it yields.
SELECT 'prices' AS feed, answer.run_date, answer.ticker, count(line_no) > 0 AS ok,
       count(line_no) FILTER (reason IS NULL) AS yielded
FROM price_fetches AS answer LEFT JOIN landed_price_lines USING (fetch_id)
GROUP BY fetch_id, answer.run_date, answer.ticker
UNION ALL
SELECT 'news', answer.run_date, answer.ticker, kind IS NULL, count(article_no)
FROM landed_responses AS answer LEFT JOIN landed_articles USING (response_id)
GROUP BY response_id, answer.run_date, answer.ticker, kind
