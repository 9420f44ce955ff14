SELECT
    vendor,
    count(*) AS checked_count,
    count(*) FILTER (breach) AS breach_count,
    count(*) FILTER (priced) AS priced_count,
    max(current_pue - pue_cap) AS worst_over_cap,
    coalesce(sum(total_volume_kwh * base_rate * (current_pue - pue_cap) / usd_rate) FILTER (priced), 0) AS excess_usd
FROM (
    SELECT
        *,
        current_pue > pue_cap AS breach,
        breach AND total_volume_kwh IS NOT NULL AND base_rate IS NOT NULL AND usd_rate > 0 AS priced
    FROM invoices
    WHERE vendor IS NOT NULL AND current_pue >= 1 AND pue_cap >= 1
)
GROUP BY vendor
HAVING breach_count > 0
