-- uses: bar_versions
SELECT ticker, date, open, high, low, close, volume, daily_return_pct, price_range, ingested_at
FROM bar_versions
WHERE superseded_at IS NULL AND traded
