-- uses: quality_gate_summary, quality_violation_rows
WITH gate AS (
    SELECT *, rows_checked - (SELECT count(DISTINCT (ticker, date)) FROM quality_violation_rows) AS sound_rows
    FROM quality_gate_summary
)
SELECT 1 AS attempt, sound_rows AS candidate_rows, 0 AS rules_failed, true AS published, sound_rows AS visible_rows
FROM gate
UNION ALL
SELECT 2, rows_checked, rules_failed, success, if(success, rows_checked, sound_rows) FROM gate
