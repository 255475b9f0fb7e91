-- uses: landed_price_lines
SELECT fetch_id, line_no, ticker, line, reason FROM landed_price_lines WHERE reason IS NOT NULL
