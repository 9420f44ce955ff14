SELECT
    record_key, vendor, invoice_number, total_amount_usd, current_pue,
    coalesce(total_amount_usd >= 50000, false) AS high_value,
    coalesce(current_pue > 1.5, false) AS pue_warning
FROM invoices
WHERE high_value OR pue_warning
