-- uses: distinct_writes
-- The latest write of each key.
SELECT *
FROM distinct_writes
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY processed_at DESC, write_id DESC) = 1
