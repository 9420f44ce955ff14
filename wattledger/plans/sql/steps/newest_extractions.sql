-- One extraction per invoice, and all those that name no vendor or no id.
SELECT *
FROM itemized_invoices
QUALIFY coalesce(vendor_name, '') = ''
    OR coalesce(invoice_id, '') = ''
    OR row_number() OVER (PARTITION BY vendor_name, invoice_id ORDER BY extracted_at DESC, extraction_id DESC) = 1
