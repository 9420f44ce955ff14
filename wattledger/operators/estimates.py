"""Approximate distinct counts and percentiles from mergeable sketches, whose size is independent of group size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.arithmetic import safe_divide
from wattledger.functions.columns import all_not_null
from wattledger.functions.dates import month_number, month_number_to_year
from wattledger.functions.text import fill_unknown
from wattledger.operators.configuration import UNKNOWN_MODEL
from wattledger.operators.spend import ALL

# 2^14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14

# A percentile's rank error is at most the number of values divided by this accuracy.
PERCENTILE_ACCURACY = 2000


def distinct_counts(invoices: DataFrame) -> DataFrame:
    """Estimate distinct vendors and source files per period, and overall by merging the per-period sketches."""
    source_cols = {"approx_vendors": "vendor", "approx_source_files": "source_file"}
    # Hash the values first, because the sketch would skip empty strings.
    sketches = [
        F.hll_sketch_agg(
            F.when(all_not_null(column), F.xxhash64(column)), REGISTER_BITS
        ).alias(name)
        for name, column in source_cols.items()
    ]
    by_period = invoices.withColumn("period", fill_unknown("period")).groupBy("period")
    by_period = by_period.agg(F.count("*").alias("invoice_count"), *sketches)
    overall = by_period.agg(
        F.lit(ALL).alias("period"),
        F.coalesce(F.sum("invoice_count"), F.lit(0)).alias("invoice_count"),
        *[F.hll_union_agg(name).alias(name) for name in source_cols],
    )
    combined = by_period.withColumn("scope", F.lit("period")).unionByName(
        overall.withColumn("scope", F.lit("total"))
    )
    estimates = [F.hll_sketch_estimate(name).alias(name) for name in source_cols]
    return combined.select("scope", "period", "invoice_count", *estimates)


def _percentiles(value: Column, quantiles: dict[str, float]) -> list[Column]:
    estimates = F.percentile_approx(
        value, list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def duration_percentiles(invoices: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 processing times per extraction model."""
    duration = F.col("processing_duration_ms")
    return (
        invoices.filter(all_not_null(duration))
        .groupBy(
            F.coalesce("bedrock_model_used", F.lit(UNKNOWN_MODEL)).alias("model_id")
        )
        .agg(
            F.count("*").alias("invoice_count"),
            F.max(duration).alias("max_ms"),
            *_percentiles(duration, {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}),
        )
    )


def cost_benchmarks(invoices: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 cost in USD per kWh by country and billing year."""
    quantiles = {"p10_usd_per_kwh": 0.1, "p50_usd_per_kwh": 0.5, "p90_usd_per_kwh": 0.9}
    return (
        invoices.filter(
            "country_code IS NOT NULL AND total_amount_usd > 0 AND total_volume_kwh > 0"
        )
        .withColumn("billing_year", month_number_to_year(month_number("period")))
        .filter(all_not_null("billing_year"))
        .groupBy("country_code", "billing_year")
        .agg(
            F.count("*").alias("invoice_count"),
            *_percentiles(
                safe_divide("total_amount_usd", "total_volume_kwh"), quantiles
            ),
        )
    )
