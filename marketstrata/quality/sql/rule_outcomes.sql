-- uses: silver_stock_prices
-- Every bar with every rule, and whether the bar meets it; null where the rule skips the bar.
SELECT *, unnest([
    {'rule': 'open_not_null', 'met': open IS NOT NULL},
    {'rule': 'high_not_null', 'met': high IS NOT NULL},
    {'rule': 'low_not_null', 'met': low IS NOT NULL},
    {'rule': 'close_not_null', 'met': close IS NOT NULL},
    {'rule': 'volume_not_null', 'met': volume IS NOT NULL},
    {'rule': 'ticker_not_null', 'met': ticker IS NOT NULL},
    {'rule': 'volume_min', 'met': volume >= 0},
    {'rule': 'return_range', 'met': abs(daily_return_pct) <= 50},
    {'rule': 'high_ge_low', 'met': high >= low},
    {'rule': 'high_ge_close', 'met': high >= close}
], recursive := true)
FROM silver_stock_prices
