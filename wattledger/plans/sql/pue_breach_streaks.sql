-- uses: dated_invoices
SELECT
    vendor, city,
    min(period) AS first_period,
    max(period) AS last_period,
    count(DISTINCT period)::INTEGER AS months,
    count(*) AS breach_count,
    max(current_pue) AS worst_pue
FROM (
    SELECT *, month_number - dense_rank() OVER (PARTITION BY vendor, city ORDER BY month_number) AS run
    FROM dated_invoices
    WHERE vendor IS NOT NULL AND city IS NOT NULL AND pue_cap >= 1 AND current_pue > pue_cap
)
GROUP BY vendor, city, run
