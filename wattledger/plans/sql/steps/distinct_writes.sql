-- Each write once, with the key under which it is stored.
SELECT DISTINCT replace(replace(invoice_number, '/', '-'), ' ', '_') AS record_key, *
FROM invoice_writes
