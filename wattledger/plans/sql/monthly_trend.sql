-- uses: period_totals
SELECT period, invoice_count, usd::DOUBLE AS total_spend_usd, kwh::DOUBLE AS total_kwh FROM period_totals
