-- uses: newest_extractions, filled_lines
SELECT
    coalesce(nullif(trim(regexp_replace(lower(description), '[\t-\r\x85\pZ]+', ' ', 'g')), ''), 'Unknown') AS service,
    coalesce(nullif(upper(regexp_replace(currency, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), ''), 'Unknown')
        AS currency,
    count(*) AS line_count,
    count(DISTINCT extraction_id) AS invoice_count,
    sum(quantity) AS total_quantity,
    coalesce(round(sum(line_total::DECIMAL(38, 6)), 2), 0)::DOUBLE AS total_spend,
    min(unit_price) AS min_unit_price,
    max(unit_price) AS max_unit_price
FROM newest_extractions JOIN filled_lines USING (extraction_id)
GROUP BY ALL
