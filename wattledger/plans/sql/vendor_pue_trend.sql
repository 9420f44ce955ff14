SELECT
    record_key, vendor, period, current_pue, pue_cap, total_volume_kwh,
    round(total_amount_usd::DECIMAL(38, 8), 2)::DOUBLE AS total_usd
FROM invoices
WHERE vendor IS NOT NULL AND period IS NOT NULL AND current_pue IS NOT NULL
