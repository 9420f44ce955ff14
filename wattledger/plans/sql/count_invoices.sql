SELECT count(*) AS total_invoices FROM invoices
