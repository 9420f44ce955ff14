WITH months AS (
    SELECT
        vendor, currency, period,
        12 * period[1:4]::int + period[6:7]::int AS month,
        sum(total_volume_kwh) AS kwh,
        sum(total_volume_kwh * current_pue) AS facility_kwh,
        sum(total_volume_kwh * current_pue * base_rate) AS energy_charge,
        sum(total_amount) AS billed,
        sum(total_amount_usd) AS usd
    FROM invoices
    WHERE vendor IS NOT NULL AND currency IS NOT NULL AND regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')
        AND total_volume_kwh > 0 AND current_pue > 0 AND base_rate > 0 AND total_amount > 0 AND total_amount_usd > 0
    GROUP BY vendor, currency, period
)
SELECT
    own.vendor, own.currency, own.period,
    own.usd AS total_usd,
    prev.usd AS prev_usd,
    own.kwh / prev.kwh AS volume_factor,
    (own.facility_kwh / own.kwh) / (prev.facility_kwh / prev.kwh) AS pue_factor,
    (own.energy_charge / own.facility_kwh) / (prev.energy_charge / prev.facility_kwh) AS price_factor,
    (own.billed / own.energy_charge) / (prev.billed / prev.energy_charge) AS fees_tax_factor,
    (own.usd / own.billed) / (prev.usd / prev.billed) AS exchange_factor
FROM months AS own
JOIN months AS prev ON prev.vendor = own.vendor AND prev.currency = own.currency AND prev.month = own.month - 1
