-- uses: winning_writes
SELECT
    CASE grouping(vendor, period, currency)
        WHEN 3 THEN 'vendor' WHEN 5 THEN 'period' WHEN 6 THEN 'currency' ELSE 'total'
    END AS dimension,
    if(dimension = 'total', 'ALL', coalesce(vendor, period, currency)) AS group_value,
    count(*) AS invoice_count,
    coalesce(round(sum(total_amount_usd::DECIMAL(38, 8)), 2), 0)::DOUBLE AS total_usd,
    coalesce(round(sum(total_volume_kwh::DECIMAL(38, 8)), 2), 0)::DOUBLE AS total_kwh
FROM (
    SELECT coalesce(nullif(COLUMNS('^(vendor|period|currency)$'), ''), 'Unknown'), total_amount_usd, total_volume_kwh
    FROM winning_writes
)
GROUP BY GROUPING SETS (vendor, period, currency, ())
