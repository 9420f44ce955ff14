SELECT
    vendor,
    count(*) AS invoice_count,
    round(sum(usd), 2)::DOUBLE AS total_spend_usd,
    round(avg(usd)::DECIMAL(38, 9), 2)::DOUBLE AS avg_invoice_usd,
    round(sum(total_volume_kwh::DECIMAL(38, 8)), 2)::DOUBLE AS total_kwh,
    round(avg(current_pue)::DECIMAL(38, 12), 4)::DOUBLE AS avg_pue
FROM (SELECT *, total_amount_usd::DECIMAL(38, 8) AS usd FROM invoices)
WHERE vendor IS NOT NULL
GROUP BY ALL
