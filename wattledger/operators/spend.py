"""Spend aggregations by month and location.

Invoices are aggregated by month before any window function, so each window partition holds at most one row per month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.arithmetic import cents, exact_sum, sum_or_zero
from wattledger.functions.columns import all_of, evaluate_once, all_not_null
from wattledger.functions.dates import (
    month_number,
    month_number_to_period,
    month_number_to_year,
)
from wattledger.functions.text import fill_unknown

SITE_KEYS = ["vendor", "city"]
ALL = "ALL"


def aggregate_by_month(
    invoices: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` and valid period, and add the ``month`` number. Periods are parsed once per group."""
    aggregated = (
        invoices.filter(all_not_null("period"))
        .groupBy(*keys, "period")
        .agg(*aggregates)
    )
    return aggregated.withColumn("month", evaluate_once(month_number("period"))).filter(
        all_not_null("month")
    )


def monthly_vendor_spend(invoices: DataFrame) -> DataFrame:
    """Compute ``total_usd`` by vendor and valid month, using only invoices with a USD amount."""
    converted = invoices.filter(all_not_null("vendor", "total_amount_usd"))
    return aggregate_by_month(
        converted, ["vendor"], exact_sum("total_amount_usd").alias("total_usd")
    )


def monthly_change(invoices: DataFrame) -> DataFrame:
    """Compute monthly vendor spend with month-over-month and year-over-year ratios and a year-to-date total."""
    vendor_window = Window.partitionBy("vendor").orderBy("month")
    ytd_window = Window.partitionBy("vendor", month_number_to_year("month")).orderBy(
        "month"
    )

    def lag_spend(months: int) -> Column:
        return F.max("total_usd").over(vendor_window.rangeBetween(-months, -months))

    return (
        monthly_vendor_spend(invoices)
        .withColumn("total_usd", cents("total_usd"))
        .withColumns({"prev_month_usd": lag_spend(1), "prev_year_usd": lag_spend(12)})
        .withColumns(
            {
                "month_ratio": F.try_divide("total_usd", "prev_month_usd"),
                "year_ratio": F.try_divide("total_usd", "prev_year_usd"),
                "year_to_date_usd": F.sum("total_usd").over(ytd_window),
            }
        )
        .withColumn("year_to_date_usd", cents("year_to_date_usd"))
        .drop("month")
    )


def decompose_spend_change(invoices: DataFrame) -> DataFrame:
    """Decompose the month-over-month spend change for each vendor and currency into five drivers.

    The drivers are energy volume, PUE, price, fees and tax, and exchange rate. Their factors multiply to the ratio of
    the two USD totals, and a factor of 1 means no effect. Only invoices whose metrics are all positive are included.
    """
    metric_columns = (
        "total_volume_kwh",
        "current_pue",
        "base_rate",
        "total_amount",
        "total_amount_usd",
    )
    kwh, pue, price, local_amount, usd = map(F.col, metric_columns)
    # Each measure includes one more driver than the previous one.
    measures = {
        "volume": kwh,
        "pue": kwh * pue,
        "price": kwh * pue * price,
        "fees_tax": local_amount,
        "exchange": usd,
    }
    eligible = invoices.filter(
        all_not_null("vendor", "currency")
        & all_of(F.col(column) > 0 for column in metric_columns)
    )
    monthly = aggregate_by_month(
        eligible,
        ["vendor", "currency"],
        *[F.sum(expr).alias(driver) for driver, expr in measures.items()],
    )

    prev_month_window = (
        Window.partitionBy("vendor", "currency").orderBy("month").rangeBetween(-1, -1)
    )
    ratios = {
        driver: F.try_divide(driver, denominator)
        for driver, denominator in zip(measures, [F.lit(1.0), *measures])
    }
    return monthly.select(
        *("vendor", "currency", "period"),
        F.col("exchange").alias("total_usd"),
        F.max("exchange").over(prev_month_window).alias("prev_usd"),
        *[
            F.try_divide(ratio, F.max(ratio).over(prev_month_window)).alias(
                f"{driver}_factor"
            )
            for driver, ratio in ratios.items()
        ],
    ).filter(all_not_null("prev_usd"))


def missing_months(invoices: DataFrame) -> DataFrame:
    """Find gaps of one or more months between each site's billed months."""
    billed_months = aggregate_by_month(
        invoices.filter(all_not_null(*SITE_KEYS)), SITE_KEYS, F.count("*")
    )
    next_billed_month = F.lead("month").over(
        Window.partitionBy(*SITE_KEYS).orderBy("month")
    )
    gaps = billed_months.withColumn(
        "months", next_billed_month - F.col("month") - 1
    ).filter("months > 0")
    return gaps.select(
        *SITE_KEYS,
        month_number_to_period(F.col("month") + 1).alias("first_missing"),
        month_number_to_period(F.col("month") + F.col("months")).alias("last_missing"),
        "months",
    )


def aggregate_spend_by_location(invoices: DataFrame) -> DataFrame:
    """Aggregate spend, energy, cost per kWh and energy-weighted PUE by city, by country and overall.

    Invoices are scanned once and pre-aggregated by location and vendor. All three levels roll up from that result.
    """
    usd = F.col("total_amount_usd")
    kwh = F.col("total_volume_kwh")
    pue = F.col("current_pue")
    has_unit_cost = all_not_null(usd) & (kwh > 0)
    has_valid_pue = (pue >= 1) & (kwh > 0)
    measures = {
        "usd": usd,
        "kwh": kwh,
        "priced_usd": F.when(has_unit_cost, usd),
        "priced_kwh": F.when(has_unit_cost, kwh),
        "facility_kwh": F.when(has_valid_pue, kwh * pue),
        "measured_kwh": F.when(has_valid_pue, kwh),
    }
    location_keys = ["country_code", "city"]
    subtotals = (
        invoices.withColumns({column: fill_unknown(column) for column in location_keys})
        .groupBy(*location_keys, "vendor")
        .agg(
            F.count("*").alias("invoices"),
            *[F.sum(expr).alias(name) for name, expr in measures.items()],
        )
    )
    aggregates = [
        F.coalesce(F.sum("invoices"), F.lit(0)).alias("invoice_count"),
        F.count_distinct("vendor").alias("vendor_count"),
        sum_or_zero("usd").alias("total_usd"),
        sum_or_zero("kwh").alias("total_kwh"),
        F.try_divide(F.sum("priced_usd"), F.sum("priced_kwh")).alias("usd_per_kwh"),
        F.try_divide(F.sum("facility_kwh"), F.sum("measured_kwh")).alias(
            "weighted_pue"
        ),
    ]
    # Compute the grand total as a global aggregate, because a rollup returns no rows for empty input.
    rollup = subtotals.groupingSets(
        [location_keys, location_keys[:1]], *location_keys
    ).agg(*aggregates)
    rollup = rollup.unionByName(subtotals.agg(*aggregates), allowMissingColumns=True)
    scope = (
        F.when(all_not_null("city"), "city")
        .when(all_not_null("country_code"), "country")
        .otherwise("total")
    )
    return rollup.select(scope.alias("scope"), "*").fillna(ALL, location_keys)
