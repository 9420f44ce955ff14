-- uses: labelled_invoices
SELECT
    vendor,
    split_part(warning, ' ', 1) AS code,
    count(*) AS warning_count,
    count(DISTINCT record_key) AS invoice_count,
    count(DISTINCT record_key) / any_value(vendor_invoices) AS invoice_share
FROM (
    SELECT *, unnest(data_quality_warnings) AS warning
    FROM (SELECT *, count(*) OVER (PARTITION BY vendor) AS vendor_invoices FROM labelled_invoices)
)
WHERE warning IS NOT NULL
GROUP BY ALL
