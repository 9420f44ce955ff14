SELECT
    min(record_key) AS first_record_key,
    vendor, period, currency, total_amount,
    list(DISTINCT invoice_number ORDER BY invoice_number) AS invoice_numbers,
    count(DISTINCT invoice_number) AS number_count,
    total_amount * (count(DISTINCT invoice_number) - 1) AS excess_amount
FROM invoices
WHERE vendor IS NOT NULL AND invoice_number IS NOT NULL AND period IS NOT NULL AND currency IS NOT NULL
    AND total_amount > 0
GROUP BY vendor, period, currency, total_amount
HAVING number_count > 1
