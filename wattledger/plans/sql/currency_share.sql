-- uses: labelled_invoices
SELECT *, if(sum(total_usd) OVER () > 0, round(100 * total_usd / sum(total_usd) OVER ()), 0)::INTEGER AS share_pct
FROM (
    SELECT currency, count(*) AS invoice_count, sum(total_amount_usd) AS total_usd FROM labelled_invoices GROUP BY ALL
)
