"""The twelve standard reports on the invoice table.

These follow SQL null semantics: sums and averages ignore nulls. Rows with a null grouping key are excluded, whereas
the metrics in :mod:`wattledger.operators.dashboard` include them.

Row-level reports break ties by record key, which makes the order deterministic and spreads skewed sort keys across
partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.arithmetic import (
    cents,
    exact_add,
    exact_mean,
    exact_sum,
    safe_divide,
    round_half_up,
)
from wattledger.functions.columns import all_not_null

# Columns required for analysis, mapped to the label reported when they are null.
MISSING_LABELS = {
    "total_volume_kwh": "missing_kwh ",
    "base_rate": "missing_rate ",
    "current_pue": "missing_pue ",
    "total_amount_usd": "missing_usd ",
}

_MAIN_COLUMNS = (
    "record_key",
    "vendor",
    "invoice_number",
    "invoice_date",
    "period",
    "currency",
    "total_amount",
    "total_amount_usd",
    "total_volume_kwh",
    "current_pue",
)


def _spend_aggregates(count_alias: str, kwh_alias: str) -> list[Column]:
    return [
        F.count("*").alias(count_alias),
        cents(exact_sum("total_amount_usd")).alias("total_spend_usd"),
        cents(exact_mean("total_amount_usd")).alias("avg_invoice_usd"),
        cents(exact_sum("total_volume_kwh")).alias(kwh_alias),
        round_half_up(exact_mean("current_pue"), 4).alias("avg_pue"),
    ]


def count_invoices(invoices: DataFrame) -> DataFrame:
    """Count the stored records."""
    return invoices.agg(F.count("*").alias("total_invoices"))


def invoice_overview(invoices: DataFrame) -> DataFrame:
    """Return the main columns of every invoice, newest first."""
    return invoices.select(*_MAIN_COLUMNS, "pue_cap").orderBy(
        F.desc_nulls_last("invoice_date"), "record_key"
    )


def summary_kpis(invoices: DataFrame) -> DataFrame:
    """Aggregate spend, energy and average PUE over invoices with a USD amount."""
    return invoices.filter(all_not_null("total_amount_usd")).agg(
        *_spend_aggregates("total_invoices", "total_kwh_consumed")
    )


def spend_by_vendor(invoices: DataFrame) -> DataFrame:
    """Aggregate spend, energy and average PUE by vendor, highest spend first."""
    by_vendor = invoices.filter(all_not_null("vendor")).groupBy("vendor")
    return by_vendor.agg(*_spend_aggregates("invoice_count", "total_kwh")).orderBy(
        F.desc_nulls_last("total_spend_usd")
    )


def _spend_per_period(invoices: DataFrame) -> DataFrame:
    by_period = invoices.filter(all_not_null("period", "total_amount_usd")).groupBy(
        "period"
    )
    return by_period.agg(
        F.count("*").alias("invoice_count"),
        cents(exact_sum("total_amount_usd")).alias("total_spend_usd"),
        cents(exact_sum("total_volume_kwh")).alias("total_kwh"),
    )


def monthly_trend(invoices: DataFrame) -> DataFrame:
    """Aggregate spend and energy by billing period for invoices with a USD amount, oldest period first."""
    return _spend_per_period(invoices).orderBy("period")


def spend_by_currency(invoices: DataFrame) -> DataFrame:
    """Aggregate local and USD spend by billing currency, with the minimum exchange rate used."""
    return (
        invoices.filter(all_not_null("currency"))
        .groupBy("currency")
        .agg(
            F.count("*").alias("invoice_count"),
            cents(exact_sum("total_amount")).alias("total_local"),
            cents(exact_sum("total_amount_usd")).alias("total_usd"),
            F.min("usd_rate").alias("usd_rate_used"),
        )
        .orderBy(F.desc_nulls_last("total_usd"))
    )


def pue_analysis(invoices: DataFrame) -> DataFrame:
    """Compare each measured PUE with its cap to support billing disputes, largest excess first."""
    status = (
        F.when(F.isnull("pue_cap"), "NO_CAP_DATA")
        .when(F.col("current_pue") > F.col("pue_cap"), "EXCEEDED")
        .otherwise("OK")
    )
    return (
        invoices.filter(all_not_null("current_pue"))
        .select(
            "record_key", "vendor", "invoice_number", "period", "current_pue", "pue_cap"
        )
        .withColumn("pue_over_cap", exact_add("current_pue", -F.col("pue_cap")))
        .withColumns(
            {"pue_over_cap": round_half_up("pue_over_cap", 4), "pue_status": status}
        )
        .orderBy(F.desc_nulls_last("pue_over_cap"), "record_key")
    )


def cost_per_kwh(invoices: DataFrame) -> DataFrame:
    """Compute each invoice's effective USD cost per kWh, including fees and tax, newest period first."""
    return (
        invoices.filter(all_not_null("total_volume_kwh", "total_amount_usd"))
        .select(
            "record_key",
            "vendor",
            "period",
            "total_volume_kwh",
            "base_rate",
            "current_pue",
            "total_amount_usd",
        )
        .withColumn(
            "effective_usd_per_kwh",
            round_half_up(safe_divide("total_amount_usd", "total_volume_kwh"), 6),
        )
        .orderBy(F.desc_nulls_last("period"), "record_key")
    )


def vendor_pue_trend(invoices: DataFrame) -> DataFrame:
    """Return PUE readings ordered by vendor and billing period."""
    return (
        invoices.filter(all_not_null("vendor", "period", "current_pue"))
        .withColumn("total_usd", cents("total_amount_usd"))
        .select(
            "record_key",
            "vendor",
            "period",
            "current_pue",
            "pue_cap",
            "total_volume_kwh",
            "total_usd",
        )
        .orderBy("vendor", "period", "record_key")
    )


def top_invoices(invoices: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` invoices by USD amount."""
    return (
        invoices.select(*_MAIN_COLUMNS)
        .orderBy(F.desc_nulls_last("total_amount_usd"), "record_key")
        .limit(count)
    )


def data_quality(invoices: DataFrame) -> DataFrame:
    """Return invoices with a null energy metric or USD amount, listing the missing fields."""
    missing = F.concat_ws(
        "",
        *[F.when(F.isnull(column), label) for column, label in MISSING_LABELS.items()]
    )
    return invoices.filter(~all_not_null(*MISSING_LABELS)).select(
        "record_key",
        "invoice_number",
        "vendor",
        "period",
        "source_file",
        "processed_at",
        missing.alias("missing_fields"),
        F.array_size("data_quality_warnings").alias("warning_count"),
    )


def period_over_period(invoices: DataFrame) -> DataFrame:
    """Compute the period-over-period change in spend. The unpartitioned window holds only one row per period."""
    return (
        _spend_per_period(invoices)
        .select("period", F.col("total_spend_usd").alias("total_usd"))
        .withColumn("prev_month_usd", F.lag("total_usd").over(Window.orderBy("period")))
        .withColumn("change_usd", cents(F.col("total_usd") - F.col("prev_month_usd")))
        .withColumn(
            "change_pct",
            round_half_up(F.try_divide("change_usd", "prev_month_usd") * 100, 1),
        )
        .orderBy("period")
    )


STANDARD_REPORTS = {
    report.__name__: report
    for report in (
        count_invoices,
        invoice_overview,
        summary_kpis,
        spend_by_vendor,
        monthly_trend,
        spend_by_currency,
        pue_analysis,
        cost_per_kwh,
        vendor_pue_trend,
        top_invoices,
        data_quality,
        period_over_period,
    )
}
