SELECT document_id, field_name, raw_value, priority
FROM (
    SELECT
        document_id,
        place,
        regexp_replace(regexp_extract(segment, '^[^:(]*'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS printed,
        regexp_replace(regexp_extract(segment, ':(.*)', 1), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS raw_value
    FROM (
        SELECT document_id, unnest(segments) AS segment, generate_subscripts(segments, 1) AS place
        FROM (SELECT document_id, regexp_split_to_array(page_text, '[\n\r|]') AS segments FROM raw_documents)
    )
) JOIN field_labels ON lower(printed) = lower(caption)
WHERE raw_value <> ''
QUALIFY row_number() OVER (PARTITION BY document_id, field_name ORDER BY priority, place) = 1
