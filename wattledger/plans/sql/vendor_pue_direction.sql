-- uses: dated_invoices
SELECT
    vendor,
    count(*)::INTEGER AS months,
    min(period) AS first_period,
    max(period) AS last_period,
    regr_intercept(pue, month_number) + regr_slope(pue, month_number) * min(month_number) AS fitted_first,
    regr_intercept(pue, month_number) + regr_slope(pue, month_number) * max(month_number) AS fitted_last,
    CASE sign(round(fitted_last - fitted_first, 6)) WHEN -1 THEN 'improving' WHEN 1 THEN 'worsening' ELSE 'flat' END
        AS direction
FROM (
    SELECT vendor, period, month_number, avg(current_pue) AS pue
    FROM dated_invoices
    WHERE vendor IS NOT NULL AND current_pue >= 1
    GROUP BY ALL
)
GROUP BY vendor
HAVING count(*) >= 3
