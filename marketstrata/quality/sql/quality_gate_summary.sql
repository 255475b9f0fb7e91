-- uses: rule_results
SELECT (SELECT count(*) FROM silver_stock_prices) AS rows_checked,
       CAST(count(*) AS INTEGER) AS rules_checked,
       CAST(count(*) FILTER (violations = 0) AS INTEGER) AS rules_passed,
       CAST(count(*) FILTER (violations > 0) AS INTEGER) AS rules_failed,
       100 * rules_passed / rules_checked AS success_percent,
       rules_failed = 0 AS success,
       coalesce(string_agg(rule, ', ' ORDER BY rule) FILTER (violations > 0), '') AS failed_rules
FROM rule_results
