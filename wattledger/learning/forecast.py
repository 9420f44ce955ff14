"""Forecast each vendor's monthly spend.

Energy spend is seasonal, but a single vendor's history is too short to estimate seasonality. The month-over-month
change for each calendar month is therefore pooled across vendors. A vendor's level is the median of its most recent
seasonally adjusted months, which is robust to a single missing or incorrectly extracted invoice.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.dates import month_number, month_number_to_period
from wattledger.operators.medians import binned_median
from wattledger.operators.spend import monthly_vendor_spend
from wattledger.scratch import materialize

LEVEL_MONTHS = 3
STEP_PRECISION = 0.001

# A vendor with no invoices for this many months is treated as inactive and forecast at zero.
DORMANT_MONTHS = 3

_MAX_EXPONENT = 700.0


def compute_seasonal_steps(history: DataFrame) -> list[float]:
    """Return the median month-over-month log change in vendor spend for January to December; zero if unobserved."""
    prev_month_window = (
        Window.partitionBy("vendor").orderBy("month").rangeBetween(-1, -1)
    )
    changes = history.withColumn(
        "step", F.log("total_usd") - F.log(F.max("total_usd").over(prev_month_window))
    )
    monthly_medians = changes.groupBy(F.col("month") % 12).agg(
        binned_median("step", STEP_PRECISION)
    )
    steps = dict(monthly_medians.collect())
    return [steps.get(month) or 0.0 for month in range(12)]


def _cumulative_seasonal_effect(month: Column, steps: list[float]) -> Column:
    """Return the cumulative sum of steps up to ``month``, capturing both seasonality and the annual trend."""
    return F.floor(month / 12) * sum(steps) + F.get(
        F.lit(list(accumulate(steps))), month % 12
    )


def forecast_spend(
    invoices: DataFrame, last_period: str, horizon: int = 3, min_history: int = 12
) -> DataFrame:
    """Forecast ``horizon`` months ahead from the history up to ``last_period``; return forecasts alongside actuals."""
    monthly_spend = materialize(monthly_vendor_spend(invoices), "vendor-months")
    month = F.col("month")
    cutoff = month_number(F.lit(last_period))
    steps = compute_seasonal_steps(monthly_spend.filter(month <= cutoff))

    # There is one row per vendor and month, so the collected lists are bounded by the number of months.
    level = F.struct(
        "month",
        (F.log("total_usd") - _cumulative_seasonal_effect(month, steps)).alias("level"),
    )
    levels = F.sort_array(
        F.collect_list(F.when((month <= cutoff) & (F.col("total_usd") > 0), level)),
        asc=False,
    )
    actuals = [
        F.max(F.when(month == cutoff + offset, F.col("total_usd")))
        for offset in range(1, horizon + 1)
    ]
    vendors = monthly_spend.groupBy("vendor").agg(
        F.count_if(month <= cutoff).cast("int").alias("history_months"),
        F.slice(levels, 1, LEVEL_MONTHS).alias("recent"),
        F.array(*actuals).alias("billed"),
    )

    target_month = cutoff + F.col("index") + 1
    median_level = F.get(
        F.sort_array("recent.level"), F.shiftright(F.size("recent"), 1)
    )
    forecast = F.exp(
        F.least(
            median_level + _cumulative_seasonal_effect(target_month, steps),
            F.lit(_MAX_EXPONENT),
        )
    )
    is_active = F.array_max("recent.month") > cutoff - DORMANT_MONTHS
    return (
        vendors.filter(F.col("history_months") >= min_history)
        .select("*", F.posexplode("billed").alias("index", "actual_usd"))
        .select(
            "vendor",
            month_number_to_period(target_month).alias("period"),
            "history_months",
            F.coalesce("actual_usd", F.lit(0.0)).alias("actual_usd"),
            F.when(is_active, forecast).otherwise(0.0).alias("forecast_usd"),
        )
    )
