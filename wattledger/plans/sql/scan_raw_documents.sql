SELECT
    document_id,
    's3://' || bucket_name || '/' || object_key AS source_file,
    size_bytes,
    if(contains(object_key, '.'), lower(string_split(object_key, '.')[-1]), NULL) AS extension,
    CASE WHEN extension = 'pdf' THEN 'document' WHEN extension IN ('jpg', 'jpeg', 'png') THEN 'image' END AS block_type,
    CASE WHEN extension IN ('pdf', 'png') THEN extension WHEN extension IN ('jpg', 'jpeg') THEN 'jpeg' END
        AS media_subtype,
    CASE WHEN extension IS NULL THEN 'no_extension' WHEN block_type IS NULL THEN 'unsupported_type' END AS error,
    row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY uploaded_at DESC, document_id DESC) = 1
        AS is_current
FROM raw_documents
WHERE starts_with(object_key, 'raw/invoices/')
