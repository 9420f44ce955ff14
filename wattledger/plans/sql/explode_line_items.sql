-- uses: extracted_lines
SELECT * FROM extracted_lines
