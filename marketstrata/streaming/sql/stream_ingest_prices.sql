-- uses: loaded_price_lines
SELECT * FROM loaded_price_lines
