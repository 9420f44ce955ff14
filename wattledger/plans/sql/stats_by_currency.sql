-- uses: labelled_invoices
SELECT currency, count(*) AS invoice_count, sum(total_amount_usd) AS total_usd FROM labelled_invoices GROUP BY ALL
