-- uses: filled_lines
SELECT * FROM filled_lines
