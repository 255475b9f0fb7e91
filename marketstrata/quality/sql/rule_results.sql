-- uses: rule_outcomes
SELECT rule, condition, count(met) AS evaluated, count(*) FILTER (NOT met) AS violations, violations = 0 AS success
FROM (VALUES
    ('open_not_null', 'open IS NOT NULL'),
    ('high_not_null', 'high IS NOT NULL'),
    ('low_not_null', 'low IS NOT NULL'),
    ('close_not_null', 'close IS NOT NULL'),
    ('volume_not_null', 'volume IS NOT NULL'),
    ('ticker_not_null', 'ticker IS NOT NULL'),
    ('volume_min', 'volume >= 0'),
    ('return_range', 'daily_return_pct BETWEEN -50 AND 50'),
    ('high_ge_low', 'high >= low'),
    ('high_ge_close', 'high >= close')
) AS rules (rule, condition)
LEFT JOIN rule_outcomes USING (rule)
GROUP BY rule, condition
