-- Every data line of the answered price requests, with the reason it cannot be loaded, if any.
WITH split AS (
    SELECT *, string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM price_fetches
    WHERE error_text IS NULL
), numbered AS (
    SELECT fetch_id, run_date, ticker, fetched_at, unnest(lines) AS line,
           CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no
    FROM split
), parsed AS (
    SELECT *, string_split(line, ',') AS fields, try_strptime(left(line, 19), '%Y-%m-%d %H:%M:%S') AS wall_clock
    FROM numbered
    WHERE line_no > 1 AND line <> ''
)
SELECT *,
       TRY_CAST(trunc(TRY_CAST(fields[6] AS DECIMAL(38, 18))) AS BIGINT) AS volume,
       CASE
           WHEN len(fields) < 6 THEN 'short_line'
           WHEN wall_clock IS NULL OR NOT regexp_matches(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN 'bad_date'
           WHEN NOT list_bool_and([
               price IN ('', 'NaN') OR coalesce(isfinite(TRY_CAST(price AS DOUBLE)), false) FOR price IN fields[2:5]
           ]) THEN 'bad_price'
           WHEN volume IS NULL THEN 'bad_volume'
       END AS reason
FROM parsed
