-- uses: loaded_price_lines
SELECT * EXCLUDE (fetch_id, line_no) FROM loaded_price_lines
