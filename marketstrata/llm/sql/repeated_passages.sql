WITH
    texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes FROM documents),
    repeats AS (
        SELECT doc_id, start
        FROM (SELECT doc_id, bytes, unnest(range(n_bytes - 99)) AS start FROM texts)
        QUALIFY row_number() OVER (PARTITION BY bytes[start + 1:start + 100] ORDER BY doc_id, start) > 1
    ),
    -- What stays lies before each run of repeats, and before the end of the text.
    kept_runs AS (
        SELECT doc_id, lag(start + 100) OVER (PARTITION BY doc_id ORDER BY start) AS run_start, start AS run_end
        FROM (SELECT doc_id, start FROM repeats UNION ALL SELECT doc_id, n_bytes FROM texts)
        QUALIFY run_start IS NULL OR run_start < run_end
    )
SELECT
    doc_id,
    n_bytes,
    (n_bytes - sum(run_end - coalesce(run_start, 0)))::BIGINT AS n_removed,
    count(*) FILTER (run_end < n_bytes) AS n_spans,
    sha256(unhex(string_agg(hex(bytes[coalesce(run_start, 0) + 1:run_end]), '' ORDER BY run_end))) AS kept_sha256
FROM texts JOIN kept_runs USING (doc_id)
GROUP BY doc_id, n_bytes
