-- uses: rule_results
SELECT rule, condition, evaluated, violations FROM rule_results WHERE NOT success
