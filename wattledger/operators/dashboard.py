"""Dashboard metrics. All records are included: missing amounts count as zero and missing dimensions as 'Unknown'."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.arithmetic import (
    cents,
    exact_sum,
    safe_divide,
    round_half_up,
    sum_or_zero,
)
from wattledger.functions.columns import built_once, is_true
from wattledger.functions.text import fill_unknown
from wattledger.operators.browsing import listing_rank
from wattledger.operators.ordering import with_position
from wattledger.operators.review import PUE_WARNING_THRESHOLD

DIMENSIONS = ("vendor", "period", "currency")
PLACE = ("city", "country", "country_code")


def fill_unknown_dimensions(invoices: DataFrame) -> DataFrame:
    """Replace null or empty vendor, period and currency values with 'Unknown'."""
    return invoices.withColumns(
        {dimension: fill_unknown(dimension) for dimension in DIMENSIONS}
    )


def _with_listing_rank(invoices: DataFrame) -> DataFrame:
    return fill_unknown_dimensions(invoices.withColumn("rank", listing_rank()))


@built_once
def _additive_aggregates() -> list[Column]:
    """Build aggregates that can be summed across groups. A PUE of zero is treated as missing."""
    measured_pue = F.nullif("current_pue", F.lit(0.0))
    return [
        F.count("*").alias("invoice_count"),
        sum_or_zero("total_amount_usd").alias("total_usd"),
        sum_or_zero("total_volume_kwh").alias("total_kwh"),
        exact_sum(measured_pue).alias("pue_sum"),
        F.count(measured_pue).alias("pue_count"),
    ]


def _kpi_columns(group_filter: Column) -> list[Column]:
    """Roll up :func:`_additive_aggregates` into KPIs. Groups matching ``group_filter`` must cover each record once."""

    def sum_filtered(column: str) -> Column:
        return sum_or_zero(F.when(group_filter, F.col(column)))

    return [
        sum_filtered("invoice_count").cast("bigint").alias("total_invoices"),
        cents(sum_filtered("total_usd")).alias("total_spend_usd"),
        round_half_up(
            safe_divide(sum_filtered("pue_sum"), sum_filtered("pue_count")), 4
        ).alias("avg_pue"),
        cents(sum_filtered("total_kwh")).alias("total_kwh"),
        round_half_up(
            safe_divide(sum_filtered("total_usd"), sum_filtered("total_kwh")), 6
        ).alias("effective_usd_per_kwh"),
    ]


def totals(invoices: DataFrame) -> DataFrame:
    """Return a single row of KPIs, even if the input is empty."""
    groups = (
        fill_unknown_dimensions(invoices)
        .groupBy("vendor", "currency")
        .agg(*_additive_aggregates())
    )
    kpis = groups.agg(
        *_kpi_columns(F.lit(True)),
        F.count_distinct("vendor").alias("vendor_count"),
        F.count_distinct("currency").alias("currency_count"),
    )
    pue_under_threshold = is_true(
        (F.col("avg_pue") != 0) & (F.col("avg_pue") < PUE_WARNING_THRESHOLD)
    )
    return kpis.select(
        "total_invoices",
        "total_spend_usd",
        "total_kwh",
        "avg_pue",
        "effective_usd_per_kwh",
        pue_under_threshold.alias("pue_under_threshold"),
        "vendor_count",
        "currency_count",
    )


def by_vendor(invoices: DataFrame) -> DataFrame:
    """Aggregate spend and energy per vendor, highest spend first, with the location from its first listed invoice."""
    vendors = (
        _with_listing_rank(invoices)
        .groupBy("vendor")
        .agg(*_additive_aggregates(), F.max_by(F.struct(*PLACE), "rank").alias("place"))
    )
    return vendors.select(
        "vendor", "invoice_count", "total_usd", "total_kwh", "place.*"
    ).orderBy(F.desc("total_usd"))


def _spend_by(invoices: DataFrame, dimension: str) -> DataFrame:
    return (
        fill_unknown_dimensions(invoices)
        .groupBy(dimension)
        .agg(*_additive_aggregates())
        .select(dimension, "invoice_count", "total_usd")
    )


def by_period(invoices: DataFrame) -> DataFrame:
    """Aggregate spend per billing period, oldest first."""
    return _spend_by(invoices, "period").orderBy("period")


def by_currency(invoices: DataFrame) -> DataFrame:
    """Aggregate USD spend per billing currency, highest spend first."""
    return _spend_by(invoices, "currency").orderBy(F.desc("total_usd"))


def currency_share(invoices: DataFrame) -> DataFrame:
    """Return each currency's spend and integer percentage of the total. The global window has one row per currency."""
    share = safe_divide(
        F.col("total_usd") * 100, F.sum("total_usd").over(Window.partitionBy())
    )
    return (
        _spend_by(invoices, "currency")
        .withColumn("share_pct", F.coalesce(share, F.lit(0.0)))
        .withColumn("share_pct", round_half_up("share_pct", 0).try_cast("int"))
        .orderBy(F.desc("total_usd"))
    )


def _aggregate_by_dimensions(invoices: DataFrame) -> DataFrame:
    """Aggregate by vendor, by period and by currency in a single scan. Each row's other two dimensions are null."""
    grouped = _with_listing_rank(invoices).groupingSets(
        [[dimension] for dimension in DIMENSIONS], *DIMENSIONS
    )
    return grouped.agg(
        *_additive_aggregates(), F.max(F.struct("rank", *PLACE)).alias("first")
    ).select("*", "first.*")


def filter_choices(invoices: DataFrame) -> DataFrame:
    """Return the distinct currencies, periods and vendors, each ordered by first appearance in the invoice list.

    ``position`` is the global row number in that order.
    """
    dimension = F.coalesce(
        *[F.when(F.isnotnull(name), name) for name in DIMENSIONS]
    ).alias("dimension")
    choices = _aggregate_by_dimensions(invoices).select(
        dimension, F.coalesce(*DIMENSIONS).alias("choice"), "invoice_count", "rank"
    )
    return (
        with_position(choices, ["dimension", F.desc("rank")], "position")
        .drop("rank")
        .orderBy("position")
    )


def build_stats_document(invoices: DataFrame) -> DataFrame:
    """Return all dashboard metrics as a single nested row.

    Records are aggregated by vendor, period and currency before being collected into arrays, so the row size depends
    only on the cardinality of those dimensions. If that is too high for one document, paginate :func:`by_vendor`.
    """

    def collect_sorted(
        dimension: str,
        sort_keys: list[Column | str],
        entry: Column,
        ascending: bool = False,
    ) -> Column:
        entries = F.collect_list(
            F.when(F.isnotnull(dimension), F.struct(*sort_keys, entry.alias("entry")))
        )
        return F.sort_array(entries, asc=ascending)["entry"]

    spend_sort_keys = [cents("total_usd"), "rank"]
    vendor_entry = F.struct("vendor", "invoice_count", "total_usd", "total_kwh", *PLACE)
    period_entry = F.struct("period", "total_usd", "invoice_count")
    currency_entry = F.struct("currency", "total_usd", "invoice_count")
    return _aggregate_by_dimensions(invoices).agg(
        *_kpi_columns(F.isnotnull("currency")),
        collect_sorted("vendor", ["rank"], F.col("vendor")).alias("vendors"),
        collect_sorted("currency", ["rank"], F.col("currency")).alias("currencies"),
        collect_sorted("vendor", spend_sort_keys, vendor_entry).alias("by_vendor"),
        collect_sorted("period", ["period"], period_entry, ascending=True).alias(
            "by_period"
        ),
        collect_sorted("currency", spend_sort_keys, currency_entry).alias(
            "by_currency"
        ),
    )
