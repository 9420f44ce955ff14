-- The invoices with a valid period, and that period as a count of months.
SELECT *, try_cast(period[1:4] AS INTEGER) * 12 + try_cast(period[6:7] AS INTEGER) - 1 AS month_number
FROM invoices
WHERE regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')
