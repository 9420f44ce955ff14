SELECT
    currency,
    count(*) AS invoice_count,
    round(sum(total_amount::DECIMAL(38, 6)), 2)::DOUBLE AS total_local,
    round(sum(total_amount_usd::DECIMAL(38, 6)), 2)::DOUBLE AS total_usd,
    min(usd_rate) AS usd_rate_used
FROM invoices
WHERE currency IS NOT NULL
GROUP BY ALL
