-- uses: extracted_lines
-- The lines with their gaps filled, and one line for each described bill without any.
SELECT
    extraction_id,
    line_number,
    description,
    coalesce(quantity, 1) AS quantity,
    coalesce(unit_price, line_total / nullif(coalesce(quantity, 1), 0)) AS unit_price,
    line_total,
    false AS from_total
FROM extracted_lines
UNION ALL
SELECT extraction_id, 1, service_description, 1, total_amount, total_amount, true
FROM itemized_invoices
WHERE extraction_id NOT IN (SELECT extraction_id FROM extracted_lines)
    AND regexp_matches(service_description, '[^\t-\r\x85\pZ]')
