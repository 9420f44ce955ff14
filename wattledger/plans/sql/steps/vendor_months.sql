-- uses: dated_invoices
-- Each vendor's spend per valid month.
SELECT vendor, period, month_number, round(sum(total_amount_usd::DECIMAL(38, 8)), 2)::DOUBLE AS usd
FROM dated_invoices
WHERE vendor IS NOT NULL AND total_amount_usd IS NOT NULL
GROUP BY ALL
