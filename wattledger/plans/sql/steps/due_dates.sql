-- Each extraction's due date, as stated or from its terms.
SELECT
    extraction_id,
    net_days,
    coalesce(due_date, invoice_date + net_days) AS due_date,
    CASE WHEN due_date IS NOT NULL THEN 'stated' WHEN invoice_date + net_days IS NOT NULL THEN 'terms' END AS due_source
FROM (
    SELECT
        *,
        try_cast(
            regexp_extract(payment_note, '(?:^|\PL)(?i:net)[\t-\r\x85\pZ]*([0-9]{1,3})(?:[^0-9]|$)', 1) AS INTEGER
        ) AS net_days
    FROM itemized_invoices
)
