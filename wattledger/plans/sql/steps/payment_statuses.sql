-- Each extraction's payment status, as stated or from its remarks.
SELECT
    extraction_id,
    coalesce(stated, noted) AS payment_status,
    CASE WHEN stated IS NOT NULL THEN 'stated' WHEN noted IS NOT NULL THEN 'note' END AS status_source
FROM (
    SELECT
        extraction_id,
        upper(trim(regexp_replace(payment_status, '[\t-\r\x85\pZ]', ' ', 'g'))) AS written,
        CASE WHEN written IN ('PAID', 'UNPAID', 'OVERDUE') THEN written END AS stated,
        regexp_replace(lower(payment_note), '[\t-\r\x85\pZ]+', ' ', 'g') AS note,
        CASE
            WHEN regexp_matches(note, '(^|\PL)paid in full(\PL|$)') THEN 'PAID'
            WHEN regexp_matches(note, 'balance( due)?: 0[0.,]*([^0-9.,]|$)') THEN 'PAID'
            WHEN regexp_matches(note, '(^|\PL)(overdue|past due)(\PL|$)') THEN 'OVERDUE'
            WHEN regexp_matches(note, '(^|\PL)(unpaid|not paid|not yet paid|outstanding|please pay)(\PL|$)')
                THEN 'UNPAID'
            WHEN regexp_matches(note, '(^|\PL)(paid|settled|payment received)(\PL|$)') THEN 'PAID'
        END AS noted
    FROM itemized_invoices
)
