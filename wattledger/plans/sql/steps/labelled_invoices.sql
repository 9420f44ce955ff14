-- The invoices as the dashboard counts them, with their place in its list.
SELECT
    * REPLACE (
        coalesce(nullif(vendor, ''), 'Unknown') AS vendor,
        coalesce(nullif(period, ''), 'Unknown') AS period,
        coalesce(nullif(currency, ''), 'Unknown') AS currency,
        coalesce(total_amount_usd, 0) AS total_amount_usd,
        coalesce(total_volume_kwh, 0) AS total_volume_kwh
    ),
    row_number() OVER (
        ORDER BY coalesce(invoices.period, '') DESC, invoice_date DESC NULLS LAST, record_key
    ) AS list_position
FROM invoices
