-- uses: vendor_months
SELECT
    billed.vendor,
    billed.period,
    billed.usd AS total_usd,
    month_ago.usd AS prev_month_usd,
    year_ago.usd AS prev_year_usd,
    billed.usd / nullif(month_ago.usd, 0) AS month_ratio,
    billed.usd / nullif(year_ago.usd, 0) AS year_ratio,
    sum(billed.usd) OVER (PARTITION BY billed.vendor, billed.period[1:4] ORDER BY billed.period) AS year_to_date_usd
FROM vendor_months AS billed
LEFT JOIN vendor_months AS month_ago
    ON month_ago.vendor = billed.vendor AND month_ago.month_number = billed.month_number - 1
LEFT JOIN vendor_months AS year_ago
    ON year_ago.vendor = billed.vendor AND year_ago.month_number = billed.month_number - 12
