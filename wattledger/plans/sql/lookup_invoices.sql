SELECT
    request_id,
    url_path[11:] AS requested_key,
    if(record_key IS NULL, 404, 200) AS status_code,
    vendor, invoice_number, period, currency, total_amount, total_amount_usd
FROM api_requests LEFT JOIN invoices ON url_path = '/invoices/' || record_key
WHERE http_method = 'GET' AND starts_with(url_path, '/invoices/')
