SELECT
    record_key, vendor, period,
    total_amount_usd / total_volume_kwh AS usd_per_kwh,
    median(total_amount_usd / total_volume_kwh) OVER (PARTITION BY vendor) AS vendor_median,
    CASE WHEN usd_per_kwh > 3 * vendor_median THEN 'high' WHEN usd_per_kwh < vendor_median / 3 THEN 'low' END AS side
FROM invoices
WHERE vendor IS NOT NULL AND total_amount_usd > 0 AND total_volume_kwh > 0
QUALIFY count(*) OVER (PARTITION BY vendor) >= 5 AND side IS NOT NULL
