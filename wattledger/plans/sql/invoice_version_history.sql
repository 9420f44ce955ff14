-- uses: distinct_writes
SELECT
    write_id,
    record_key,
    row_number() OVER versions AS version_number,
    processed_at AS valid_from,
    lead(processed_at) OVER versions AS valid_to,
    lead(write_id) OVER versions IS NULL AS is_current,
    if(row_number() OVER versions = 1, [], list_filter([
        if(vendor IS DISTINCT FROM lag(vendor) OVER versions, 'vendor', NULL),
        if(invoice_date IS DISTINCT FROM lag(invoice_date) OVER versions, 'invoice_date', NULL),
        if(period IS DISTINCT FROM lag(period) OVER versions, 'period', NULL),
        if(currency IS DISTINCT FROM lag(currency) OVER versions, 'currency', NULL),
        if(total_amount IS DISTINCT FROM lag(total_amount) OVER versions, 'total_amount', NULL),
        if(tax_amount IS DISTINCT FROM lag(tax_amount) OVER versions, 'tax_amount', NULL),
        if(total_volume_kwh IS DISTINCT FROM lag(total_volume_kwh) OVER versions, 'total_volume_kwh', NULL),
        if(base_rate IS DISTINCT FROM lag(base_rate) OVER versions, 'base_rate', NULL),
        if(current_pue IS DISTINCT FROM lag(current_pue) OVER versions, 'current_pue', NULL),
        if(pue_cap IS DISTINCT FROM lag(pue_cap) OVER versions, 'pue_cap', NULL)
    ], lambda field: field IS NOT NULL)) AS changed_fields
FROM distinct_writes
WINDOW versions AS (PARTITION BY record_key ORDER BY processed_at, write_id)
