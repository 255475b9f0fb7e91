-- uses: bar_versions
SELECT CAST(ingested_at AS DATE) AS load_date, count(*) AS row_count,
       count(*) FILTER (open + high + low + close IS NULL) AS null_price,
       count(*) FILTER (volume <= 0) AS no_volume,
       count(*) FILTER (close <= 0) AS nonpositive_close,
       count(*) FILTER (daily_return_pct NOT BETWEEN -50 AND 50) AS return_out_of_range,
       count(*) FILTER (high < low) AS high_below_low,
       count(*) FILTER (high < close) AS high_below_close
FROM bar_versions
GROUP BY ALL
