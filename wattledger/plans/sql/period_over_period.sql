-- uses: period_totals
SELECT
    period,
    usd::DOUBLE AS total_usd,
    earlier::DOUBLE AS prev_month_usd,
    (usd - earlier)::DOUBLE AS change_usd,
    round((100 * (usd - earlier) / nullif(earlier, 0))::DECIMAL(38, 10), 1)::DOUBLE AS change_pct
FROM (SELECT *, lag(usd) OVER (ORDER BY period) AS earlier FROM period_totals)
