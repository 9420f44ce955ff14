-- uses: labelled_invoices
SELECT
    vendor,
    count(*) AS invoice_count,
    sum(total_amount_usd) AS total_usd,
    sum(total_volume_kwh) AS total_kwh,
    first(city ORDER BY list_position) AS city,
    first(country ORDER BY list_position) AS country,
    first(country_code ORDER BY list_position) AS country_code
FROM labelled_invoices
GROUP BY ALL
