SELECT
    upload.document_id,
    min(responded_at) AS first_answer_at,
    (epoch_us(first_answer_at) - epoch_us(any_value(uploaded_at))) // 1000 AS latency_ms,
    CASE
        WHEN latency_ms IS NULL THEN 'unanswered'
        WHEN latency_ms <= 8000 THEN 'before_refresh'
        WHEN latency_ms <= 300000 THEN 'in_time'
        ELSE 'late'
    END AS speed
FROM raw_documents AS upload LEFT JOIN model_responses AS answer
    ON upload.document_id = answer.document_id AND responded_at >= uploaded_at AND raw_response IS NOT NULL
WHERE starts_with(upload.object_key, 'raw/invoices/') AND regexp_matches(lower(upload.object_key), '\.(pdf|png|jpe?g)$')
GROUP BY upload.document_id
