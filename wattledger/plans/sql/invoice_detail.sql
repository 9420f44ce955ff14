SELECT
    record_key, vendor, invoice_number,
    nullif(city, '') || ', ' || nullif(country, '') AS location,
    '1 USD = ' || rtrim(rtrim(nullif(usd_rate, 0)::VARCHAR::DECIMAL(38, 20)::VARCHAR, '0'), '.') || ' '
        || nullif(currency, '') AS rate_text,
    if(current_pue IS NULL, NULL, pue_cap IS NOT NULL AND current_pue > pue_cap) AS pue_exceeded,
    if(current_pue <> 0 AND pue_cap <> 0, if(current_pue > pue_cap, 'Exceeds Cap', 'Within Cap'), NULL) AS pue_status,
    coalesce(data_quality_warnings, []) AS warnings
FROM invoices
