WITH names AS (
    SELECT ticker, lower(regexp_replace(' ' || name || ' ', '[^\pL\pN]+', ' ', 'g')) AS name
    FROM (SELECT ticker, unnest(string_split(company, ' OR ')) AS name FROM ticker_universe)
), searchable AS (
    SELECT *, array_to_string([
               lower(regexp_replace(' ' || field || ' ', '[^\pL\pN]+', ' ', 'g'))
               FOR field IN [title, description, content]
           ], '|') AS words
    FROM article_archive
    WHERE lang = 'en'
), matches AS (
    SELECT DISTINCT ticker, article_id, source, title, url, published_at
    FROM searchable JOIN names ON contains(words, name)
    WHERE name <> ' ' AND contains(words, ' stock ')
)
SELECT ticker,
       CAST(row_number() OVER (PARTITION BY ticker ORDER BY published_at DESC NULLS LAST, article_id) AS INTEGER)
           AS position,
       article_id, source, title, url, published_at
FROM matches
QUALIFY position <= 20
