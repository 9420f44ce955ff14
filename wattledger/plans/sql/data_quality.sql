SELECT
    record_key, invoice_number, vendor, period, source_file, processed_at,
    concat(
        if(total_volume_kwh IS NULL, 'missing_kwh ', ''),
        if(base_rate IS NULL, 'missing_rate ', ''),
        if(current_pue IS NULL, 'missing_pue ', ''),
        if(total_amount_usd IS NULL, 'missing_usd ', '')
    ) AS missing_fields,
    len(data_quality_warnings)::INTEGER AS warning_count
FROM invoices
WHERE missing_fields <> ''
