-- uses: dated_invoices
SELECT
    vendor, city,
    printf('%04d-%02d', (month_number + 1) // 12, (month_number + 1) % 12 + 1) AS first_missing,
    printf('%04d-%02d', (next_billed - 1) // 12, (next_billed - 1) % 12 + 1) AS last_missing,
    next_billed - month_number - 1 AS months
FROM (
    SELECT *, lead(month_number) OVER (PARTITION BY vendor, city ORDER BY month_number) AS next_billed
    FROM dated_invoices
    WHERE vendor IS NOT NULL AND city IS NOT NULL
)
WHERE next_billed - month_number > 1
