-- uses: rule_results
SELECT rule, evaluated, violations, success FROM rule_results
