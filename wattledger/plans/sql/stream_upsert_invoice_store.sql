-- uses: winning_writes
SELECT * FROM winning_writes
