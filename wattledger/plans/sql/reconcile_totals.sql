SELECT
    extraction_id,
    net AS subtotal,
    tax AS tax_amount,
    total_amount,
    round(lines, 2)::DOUBLE AS line_sum,
    round(net::DECIMAL(30, 6) + tax::DECIMAL(30, 6) - total_amount::DECIMAL(30, 6), 2)::DOUBLE AS total_gap,
    round(lines - net::DECIMAL(30, 6), 2)::DOUBLE AS line_gap,
    CASE
        WHEN abs(total_gap) > 0.5 OR abs(line_gap) > 0.5 THEN 'mismatch'
        WHEN total_gap IS NULL AND line_gap IS NULL THEN 'unchecked'
        ELSE 'ok'
    END AS status
FROM (
    SELECT
        extraction_id,
        total_amount,
        if(total_amount IS NOT NULL AND tax_amount IS NULL, coalesce(subtotal, total_amount), subtotal) AS net,
        if(total_amount IS NOT NULL AND tax_amount IS NULL, 0, tax_amount) AS tax,
        list_sum(list_transform(line_items, lambda line: line.line_total::DECIMAL(30, 6))) AS lines
    FROM itemized_invoices
)
