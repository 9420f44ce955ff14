-- Spend and energy of the converted invoices of each period.
SELECT
    period,
    count(*) AS invoice_count,
    round(sum(total_amount_usd::DECIMAL(38, 8)), 2) AS usd,
    round(sum(total_volume_kwh::DECIMAL(38, 8)), 2) AS kwh
FROM invoices
WHERE period IS NOT NULL AND total_amount_usd IS NOT NULL
GROUP BY ALL
