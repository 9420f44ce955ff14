SELECT
    record_key,
    period_position,
    row_number() OVER (ORDER BY coalesce(vendor, ''), period_position) AS vendor_position,
    row_number() OVER (ORDER BY total_amount_usd DESC NULLS LAST, period_position) AS usd_position
FROM (
    SELECT
        *,
        row_number() OVER (ORDER BY coalesce(period, '') DESC, invoice_date DESC NULLS LAST, record_key)
            AS period_position
    FROM invoices
)
