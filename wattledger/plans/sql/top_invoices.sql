SELECT
    record_key, vendor, invoice_number, invoice_date, period, currency, total_amount, total_amount_usd,
    total_volume_kwh, current_pue
FROM invoices
QUALIFY row_number() OVER (ORDER BY total_amount_usd DESC NULLS LAST, record_key) <= 10
