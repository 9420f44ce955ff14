SELECT
    record_key, vendor, invoice_number, period, current_pue, pue_cap,
    round(current_pue::DECIMAL(30, 12) - pue_cap::DECIMAL(30, 12), 4)::DOUBLE AS pue_over_cap,
    if(pue_cap IS NULL, 'NO_CAP_DATA', if(current_pue > pue_cap, 'EXCEEDED', 'OK')) AS pue_status
FROM invoices
WHERE current_pue IS NOT NULL
