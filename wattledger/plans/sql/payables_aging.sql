-- uses: newest_extractions, due_dates, payment_statuses
SELECT
    coalesce(nullif(vendor_name, ''), 'Unknown') AS vendor_name,
    coalesce(nullif(currency, ''), 'Unknown') AS currency,
    CASE
        WHEN due_dates.due_date IS NULL THEN 'no_due_date'
        WHEN DATE '2026-01-01' - due_dates.due_date <= 0 THEN 'not_due'
        WHEN DATE '2026-01-01' - due_dates.due_date <= 30 THEN '1_30'
        WHEN DATE '2026-01-01' - due_dates.due_date <= 60 THEN '31_60'
        WHEN DATE '2026-01-01' - due_dates.due_date <= 90 THEN '61_90'
        ELSE 'over_90'
    END AS age_band,
    count(*) AS invoice_count,
    coalesce(round(sum(total_amount::DECIMAL(38, 6)), 2), 0)::DOUBLE AS open_amount
FROM newest_extractions JOIN due_dates USING (extraction_id) JOIN payment_statuses USING (extraction_id)
WHERE payment_statuses.payment_status IS DISTINCT FROM 'PAID'
GROUP BY ALL
