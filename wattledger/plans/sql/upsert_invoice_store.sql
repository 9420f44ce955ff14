-- uses: winning_writes
SELECT
    record_key, merge_action,
    if(merge_action IN ('inserted', 'replaced'), write_id, NULL) AS write_id,
    unnest(if(merge_action IN ('inserted', 'replaced'), written, held))
FROM (
    SELECT
        *,
        CASE
            WHEN held IS NULL THEN 'inserted'
            WHEN written IS NULL THEN 'untouched'
            WHEN held.processed_at > written.processed_at THEN 'stale'
            ELSE 'replaced'
        END AS merge_action
    FROM (
        SELECT
            record_key,
            struct_pack(vendor, invoice_number, period, total_amount, total_amount_usd, current_pue, processed_at)
                AS held
        FROM invoices
    ) FULL JOIN (
        SELECT
            record_key,
            write_id,
            struct_pack(vendor, invoice_number, period, total_amount, total_amount_usd, current_pue, processed_at)
                AS written
        FROM winning_writes
    ) USING (record_key)
)
