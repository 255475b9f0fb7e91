-- uses: rule_outcomes
SELECT ticker, date, rule, open, high, low, close, volume, daily_return_pct FROM rule_outcomes WHERE NOT met
