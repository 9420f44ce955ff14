SELECT
    record_key, vendor, invoice_number, invoice_date, period, currency, total_amount, total_amount_usd,
    total_volume_kwh, current_pue, pue_cap
FROM invoices
