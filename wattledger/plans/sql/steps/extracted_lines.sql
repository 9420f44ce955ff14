-- Every entry of every list of line items.
SELECT extraction_id, line_number::INTEGER AS line_number, invoice_id, vendor_name, currency, line.*
FROM (SELECT *, unnest(line_items) AS line, generate_subscripts(line_items, 1) AS line_number FROM itemized_invoices)
WHERE line IS NOT NULL
