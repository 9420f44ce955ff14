SELECT
    record_key, vendor, period, total_volume_kwh, base_rate, current_pue, total_amount_usd,
    round(if(total_volume_kwh > 0, total_amount_usd / total_volume_kwh, NULL)::DECIMAL(38, 14), 6)::DOUBLE
        AS effective_usd_per_kwh
FROM invoices
WHERE total_volume_kwh IS NOT NULL AND total_amount_usd IS NOT NULL
