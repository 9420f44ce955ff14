SELECT DISTINCT
    min(record_key) OVER own_number AS record_key,
    invoice_number,
    first_value(invoice_number) OVER charge AS original_number,
    vendor, period, currency, total_amount,
    min(invoices.invoice_date) OVER own_number AS invoice_date,
    first_value(invoices.invoice_date) OVER charge AS original_date
FROM invoices
WHERE vendor IS NOT NULL AND invoice_number IS NOT NULL AND period IS NOT NULL AND currency IS NOT NULL
    AND total_amount > 0
WINDOW
    own_number AS (PARTITION BY vendor, period, currency, total_amount, invoice_number),
    charge AS (
        PARTITION BY vendor, period, currency, total_amount
        ORDER BY invoices.invoice_date NULLS LAST, processed_at NULLS LAST, invoice_number
    )
QUALIFY invoice_number <> original_number
