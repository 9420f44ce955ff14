-- uses: distinct_writes, winning_writes
SELECT
    own.vendor, own.invoice_number, record_key, own.write_id, own.total_amount_usd,
    kept.write_id AS kept_write_id,
    kept.vendor AS kept_vendor,
    kept.invoice_number AS kept_invoice_number,
    count(*) OVER (PARTITION BY record_key) AS invoices_on_key
FROM (
    SELECT *
    FROM distinct_writes
    QUALIFY row_number() OVER (PARTITION BY vendor, invoice_number ORDER BY processed_at DESC, write_id DESC) = 1
) AS own JOIN winning_writes AS kept USING (record_key)
QUALIFY own.write_id <> kept.write_id
