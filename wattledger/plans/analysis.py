"""Cost, efficiency and invoice anomaly queries that extend the standard reports."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import (
    doubts,
    efficiency,
    estimates,
    review,
    spend,
    vendor_names,
)
from wattledger.sources.tables import load


def threshold_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices flagged for review because of a high amount or PUE."""
    return review.threshold_flags(load(spark, data_dir, "invoices"))


def warning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warnings by vendor and warning code."""
    return review.warning_counts(load(spark, data_dir, "invoices"))


def explain_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored warning and its details as a human-readable message for reviewers."""
    return doubts.explain_warnings(load(spark, data_dir, "invoices"))


def double_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges billed under multiple invoice numbers."""
    return review.find_double_billing(load(spark, data_dir, "invoices"))


def rebilled_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices to put on payment hold because they duplicate a charge under a different invoice number."""
    return review.rebilled_invoices(load(spark, data_dir, "invoices"))


def cost_per_kwh_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose cost per kWh is over three times, or under a third of, their vendor's median."""
    return review.cost_outliers(load(spark, data_dir, "invoices"))


def pue_dispute_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the USD amount each vendor billed for PUE above the cap."""
    return efficiency.dispute_value(load(spark, data_dir, "invoices"))


def pue_breach_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive months in which a site exceeded its PUE cap."""
    return efficiency.breach_streaks(load(spark, data_dir, "invoices"))


def vendor_pue_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PUE trend for each vendor."""
    return efficiency.pue_trend(load(spark, data_dir, "invoices"))


def vendor_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vendor's monthly spend month over month and year over year."""
    return spend.monthly_change(load(spark, data_dir, "invoices"))


def spend_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each vendor's monthly spend change into volume, PUE, energy price, fees and tax, and exchange rate."""
    return spend.decompose_spend_change(load(spark, data_dir, "invoices"))


def missing_billing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each site's monthly billing history."""
    return spend.missing_months(load(spark, data_dir, "invoices"))


def spend_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend, energy and efficiency by city, by country and overall."""
    return spend.aggregate_spend_by_location(load(spark, data_dir, "invoices"))


def vendor_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group name variants of the same vendor and compute each group's total spend."""
    return vendor_names.group_vendor_names(load(spark, data_dir, "invoices"))


def approx_distinct_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vendor and source file counts by period and overall."""
    return estimates.distinct_counts(load(spark, data_dir, "invoices"))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and tail latency for each extraction model."""
    return estimates.duration_percentiles(load(spark, data_dir, "invoices"))


def approx_cost_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cost per kWh by country and year."""
    return estimates.cost_benchmarks(load(spark, data_dir, "invoices"))
