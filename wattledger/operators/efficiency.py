"""Power usage effectiveness (PUE) cap breaches and trends.

Invoices are aggregated by month before any window function, so window partitions hold at most one row per month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.arithmetic import safe_divide, round_half_up
from wattledger.functions.columns import all_not_null
from wattledger.functions.dates import month_number_to_period
from wattledger.operators.spend import SITE_KEYS, aggregate_by_month


def dispute_value(invoices: DataFrame) -> DataFrame:
    """Return the breach count, worst breach and excess USD billed for each vendor that exceeded a PUE cap."""
    over_cap = F.col("current_pue") - F.col("pue_cap")
    excess_usd = F.when(
        over_cap > 0,
        safe_divide(
            F.col("total_volume_kwh") * F.col("base_rate") * over_cap, "usd_rate"
        ),
    )
    return (
        invoices.filter("vendor IS NOT NULL AND current_pue >= 1 AND pue_cap >= 1")
        .groupBy("vendor")
        .agg(
            F.count("*").alias("checked_count"),
            F.count_if(over_cap > 0).alias("breach_count"),
            F.count(excess_usd).alias("priced_count"),
            F.max(over_cap).alias("worst_over_cap"),
            F.coalesce(F.sum(excess_usd), F.lit(0.0)).alias("excess_usd"),
        )
        .filter("breach_count > 0")
    )


def breach_streaks(invoices: DataFrame) -> DataFrame:
    """Return the streaks of consecutive calendar months in which a site exceeded its PUE cap."""
    breaches = invoices.filter(all_not_null(*SITE_KEYS)).filter(
        "pue_cap >= 1 AND current_pue > pue_cap"
    )
    monthly = aggregate_by_month(
        breaches,
        SITE_KEYS,
        F.count("*").alias("breaches"),
        F.max("current_pue").alias("worst_pue"),
    )
    # Gaps and islands: month minus row number is constant within a streak, so it identifies the streak.
    streak_id = F.col("month") - F.row_number().over(
        Window.partitionBy(*SITE_KEYS).orderBy("month")
    )
    return (
        monthly.withColumn("run", streak_id)
        .groupBy(*SITE_KEYS, "run")
        .agg(
            month_number_to_period(F.min("month")).alias("first_period"),
            month_number_to_period(F.max("month")).alias("last_period"),
            F.count("*").cast("int").alias("months"),
            F.sum("breaches").alias("breach_count"),
            F.max("worst_pue").alias("worst_pue"),
        )
        .drop("run")
    )


def pue_trend(invoices: DataFrame, min_months: int = 3) -> DataFrame:
    """Fit a least-squares line to each vendor's monthly mean PUE and classify it as improving, worsening or flat."""
    valid_invoices = invoices.filter("vendor IS NOT NULL AND current_pue >= 1")
    regressions = (
        aggregate_by_month(
            valid_invoices, ["vendor"], F.avg("current_pue").alias("pue")
        )
        .groupBy("vendor")
        .agg(
            F.count("*").cast("int").alias("months"),
            F.min("month").alias("first"),
            F.max("month").alias("last"),
            F.avg("month").alias("centre"),
            F.avg("pue").alias("level"),
            F.regr_slope("pue", "month").alias("slope"),
        )
        .filter(F.col("months") >= min_months)
    )
    bounds = ("first", "last")
    fitted = regressions.select(
        "vendor",
        "months",
        *[month_number_to_period(bound).alias(f"{bound}_period") for bound in bounds],
        *[
            (F.col("level") + F.col("slope") * (F.col(bound) - F.col("centre"))).alias(
                f"fitted_{bound}"
            )
            for bound in bounds
        ],
    )
    change = round_half_up(F.col("fitted_last") - F.col("fitted_first"), 6)
    direction = (
        F.when(change < 0, "improving").when(change > 0, "worsening").otherwise("flat")
    )
    return fitted.withColumn("direction", direction)
