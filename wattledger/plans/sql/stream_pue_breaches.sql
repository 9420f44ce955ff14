-- uses: distinct_writes
SELECT
    vendor, invoice_number,
    if(current_pue > pue_cap, 'open', 'cleared') AS alert_state,
    count(*) FILTER (current_pue > pue_cap) OVER invoice AS breach_writes,
    min(processed_at) FILTER (current_pue > pue_cap) OVER invoice AS first_breach_at,
    write_id, current_pue, pue_cap
FROM distinct_writes
WINDOW invoice AS (PARTITION BY vendor, invoice_number)
QUALIFY breach_writes > 0 AND row_number() OVER (invoice ORDER BY processed_at DESC, write_id DESC) = 1
