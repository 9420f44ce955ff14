SELECT term, record_key, vendor, invoice_number, period, currency, total_amount_usd
FROM (SELECT *, unnest(['Nok', '2024-07', 'KRÖL', '/2023/']) AS term FROM invoices)
WHERE contains(lower(vendor), lower(term))
    OR contains(lower(invoice_number), lower(term))
    OR contains(period, lower(term))
    OR contains(currency, upper(term))
