SELECT
    CASE grouping(nation, town) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END AS scope,
    coalesce(nation, 'ALL') AS country_code,
    coalesce(town, 'ALL') AS city,
    count(*) AS invoice_count,
    count(DISTINCT vendor) AS vendor_count,
    coalesce(sum(usd), 0) AS total_usd,
    coalesce(sum(kwh), 0) AS total_kwh,
    sum(usd) FILTER (kwh > 0) / sum(kwh) FILTER (kwh > 0 AND usd IS NOT NULL) AS usd_per_kwh,
    sum(pue * kwh) FILTER (pue >= 1 AND kwh > 0) / sum(kwh) FILTER (pue >= 1 AND kwh > 0) AS weighted_pue
FROM (
    SELECT
        coalesce(nullif(country_code, ''), 'Unknown') AS nation,
        coalesce(nullif(city, ''), 'Unknown') AS town,
        vendor,
        total_amount_usd AS usd,
        total_volume_kwh AS kwh,
        current_pue AS pue
    FROM invoices
)
GROUP BY ROLLUP (nation, town)
