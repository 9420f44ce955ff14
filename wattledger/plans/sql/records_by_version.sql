SELECT
    coalesce(pipeline_version, 'unknown') AS record_version,
    coalesce(bedrock_model_used, 'unknown') AS model_id,
    coalesce(pipeline_version, 'unknown') = '3.0' AS is_current,
    count(*) AS invoice_count,
    count(*) FILTER (
        vendor IS NOT NULL AND invoice_number IS NOT NULL AND invoice_date IS NOT NULL AND total_amount IS NOT NULL
    ) AS complete_count,
    count(*) FILTER (len(data_quality_warnings) > 0) AS warned_count,
    coalesce(sum(total_amount_usd), 0) AS total_usd
FROM invoices
GROUP BY ALL
