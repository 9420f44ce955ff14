-- uses: distinct_writes
SELECT
    vendor, invoice_number, write_id, period, currency, total_amount, total_amount_usd, processed_at,
    count(*) OVER (PARTITION BY vendor, invoice_number) AS version_count
FROM distinct_writes
QUALIFY row_number() OVER (PARTITION BY vendor, invoice_number ORDER BY processed_at DESC, write_id DESC) = 1
