"""Plans for the web dashboard's metrics, invoice list, search and detail view."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs import delivery
from wattledger.operators import browsing, dashboard
from wattledger.scratch import scratch_folder
from wattledger.sources.tables import load, table_path

# Default search terms: a vendor or currency, a month, an accented name and a partial invoice number.
SAVED_SEARCHES = ("Nok", "2024-07", "KRÖL", "/2023/")


def stats_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary metrics, treating null amounts as zero."""
    return dashboard.totals(load(spark, data_dir, "invoices"))


def stats_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and energy by vendor, with the location from each vendor's latest invoice."""
    return dashboard.by_vendor(load(spark, data_dir, "invoices"))


def stats_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by billing period, grouping missing periods under 'Unknown'."""
    return dashboard.by_period(load(spark, data_dir, "invoices"))


def stats_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate USD spend by currency, grouping missing currencies under 'Unknown'."""
    return dashboard.by_currency(load(spark, data_dir, "invoices"))


def currency_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's percentage of total spend."""
    return dashboard.currency_share(load(spark, data_dir, "invoices"))


def filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct vendors, periods and currencies, ordered by first appearance in the invoice list."""
    return dashboard.filter_choices(load(spark, data_dir, "invoices"))


def stats_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all metrics for the stored record files as a single JSON document and read it back."""
    return delivery.export_stats(
        spark, table_path(data_dir, "stored_files"), scratch_folder(spark, "stats")
    ).rows


def list_stored_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the readable record files, numbered from the latest period; report and skip unreadable files."""
    return delivery.list_files(
        spark, table_path(data_dir, "stored_files"), scratch_folder(spark, "listing")
    )


def lookup_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each logged single-invoice lookup request."""
    return browsing.resolve_lookups(
        load(spark, data_dir, "api_requests"), load(spark, data_dir, "invoices")
    )


def search_invoices(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = SAVED_SEARCHES
) -> DataFrame:
    """Find invoices whose vendor, invoice number, period or currency contains any of the search terms."""
    return browsing.search(load(spark, data_dir, "invoices"), terms)


def sort_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each invoice's sort position by period, by vendor and by USD amount, for pagination."""
    sort_orders = {
        "vendor_position": browsing.SortOrder("vendor", descending=False),
        "usd_position": browsing.SortOrder("total_amount_usd", descending=True),
    }
    return browsing.compute_sort_positions(
        load(spark, data_dir, "invoices"), sort_orders
    )


def invoice_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the derived fields shown in each invoice's detail view."""
    return browsing.build_detail_view(load(spark, data_dir, "invoices"))
