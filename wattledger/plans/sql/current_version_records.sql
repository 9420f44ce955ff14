SELECT * FROM invoices WHERE pipeline_version = '3.0'
