-- uses: due_dates
SELECT * FROM due_dates
