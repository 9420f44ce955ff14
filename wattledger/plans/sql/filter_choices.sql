-- uses: labelled_invoices
SELECT
    dimension, choice, count(*) AS invoice_count,
    row_number() OVER (ORDER BY dimension, min(list_position)) AS position
FROM (UNPIVOT labelled_invoices ON vendor, period, currency INTO NAME dimension VALUE choice)
GROUP BY dimension, choice
