-- uses: labelled_invoices
SELECT
    count(*) AS total_invoices,
    coalesce(round(sum(total_amount_usd::DECIMAL(38, 8)), 2), 0)::DOUBLE AS total_spend_usd,
    coalesce(round(sum(total_volume_kwh::DECIMAL(38, 8)), 2), 0)::DOUBLE AS total_kwh,
    round(avg(nullif(current_pue, 0))::DECIMAL(38, 12), 4)::DOUBLE AS avg_pue,
    round(
        if(sum(total_volume_kwh) > 0, sum(total_amount_usd) / sum(total_volume_kwh), NULL)::DECIMAL(38, 14), 6
    )::DOUBLE AS effective_usd_per_kwh,
    coalesce(avg_pue <> 0 AND avg_pue < 1.5, false) AS pue_under_threshold,
    count(DISTINCT vendor) AS vendor_count,
    count(DISTINCT currency) AS currency_count
FROM labelled_invoices
