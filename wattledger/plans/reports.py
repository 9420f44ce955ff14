"""Plans for the twelve standard reports, CSV export and SQL table publishing."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.jobs import delivery
from wattledger.operators import reports
from wattledger.scratch import scratch_folder
from wattledger.sources.tables import load, table_path


def count_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in the invoice store."""
    return reports.count_invoices(load(spark, data_dir, "invoices"))


def invoice_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every invoice's amounts and energy metrics, newest first."""
    return reports.invoice_overview(load(spark, data_dir, "invoices"))


def summary_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend, energy and mean PUE across all invoices converted to USD."""
    return reports.summary_kpis(load(spark, data_dir, "invoices"))


def spend_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors by USD spend, with their energy usage and mean PUE."""
    return reports.spend_by_vendor(load(spark, data_dir, "invoices"))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate USD spend and energy by billing period."""
    return reports.monthly_trend(load(spark, data_dir, "invoices"))


def spend_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by currency, in both the billing currency and USD."""
    return reports.spend_by_currency(load(spark, data_dir, "invoices"))


def pue_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measured PUE with its cap, worst first."""
    return reports.pue_analysis(load(spark, data_dir, "invoices"))


def cost_per_kwh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each invoice's USD cost per kWh, including fees and tax."""
    return reports.cost_per_kwh(load(spark, data_dir, "invoices"))


def vendor_pue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PUE readings by vendor and period."""
    return reports.vendor_pue_trend(load(spark, data_dir, "invoices"))


def top_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten invoices by USD amount."""
    return reports.top_invoices(load(spark, data_dir, "invoices"))


def data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices with a missing energy volume or USD amount."""
    return reports.data_quality(load(spark, data_dir, "invoices"))


def period_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in spend between consecutive billing periods."""
    return reports.period_over_period(load(spark, data_dir, "invoices"))


def export_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all twelve reports as CSV, read them back and return the row count of each."""
    exports = delivery.export_reports(
        spark, table_path(data_dir, "invoices"), scratch_folder(spark, "reports")
    )
    count_dfs = [
        export.rows.agg(F.lit(name).alias("report"), F.count("*").alias("row_count"))
        for name, export in exports.items()
    ]
    return functools.reduce(lambda left, right: left.union(right), count_dfs)


def publish_invoice_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the records as the JSON table ``invoice_db.invoices`` and return that table."""
    return spark.table(
        delivery.publish(
            spark, table_path(data_dir, "invoices"), scratch_folder(spark, "published")
        )
    )
