"""Jobs that export and publish the invoice store for users and downstream tools."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import dashboard, stored_files
from wattledger.operators.reports import STANDARD_REPORTS
from wattledger.scratch import cached
from wattledger.sources import exports
from wattledger.sources.store import open_output_table
from wattledger.sources.tables import read_table

DATABASE = "invoice_db"
TABLE = "invoices"

# Small reports leave most of a cluster idle, so several are exported concurrently.
MAX_CONCURRENT_REPORTS = 6


class Export(NamedTuple):
    """An export directory and the DataFrame read back from it."""

    path: str
    rows: DataFrame


def publish(
    spark: SparkSession,
    invoices: str,
    output: str,
    database: str = DATABASE,
    table: str = TABLE,
) -> str:
    """Write the records as newline-delimited JSON, register them as an external table, and return its name.

    Each run writes a new version and then switches the table to it, so readers never see duplicates.
    """
    path = exports.write_records(
        read_table(spark, invoices, "invoices"), f"{output}/processed"
    )
    return exports.register_records(
        spark, path, database, table, database_folder=f"{output}/database"
    )


def register_invoices(spark: SparkSession, invoices: str) -> DataFrame:
    """Register the invoices as the temporary view ``invoices`` and return it."""
    read_table(spark, invoices, "invoices").createOrReplaceTempView(TABLE)
    return spark.table(TABLE)


def _export_csv(df: DataFrame, output_dir: str) -> Export:
    path = exports.write_csv(df, output_dir)
    return Export(path, exports.read_csv(df.sparkSession, path, df.schema))


def export_reports(
    spark: SparkSession, invoices: str, output: str, reports: Sequence[str] = ()
) -> dict[str, Export]:
    """Export the given standard reports (all twelve by default) as CSV, each to a subdirectory named after it."""
    if unknown := sorted(set(reports) - set(STANDARD_REPORTS)):
        raise ValueError(
            f"There is no report {', '.join(unknown)}; choose from {', '.join(STANDARD_REPORTS)}."
        )
    invoices_df = register_invoices(spark, invoices)

    def export_report(name: str) -> Export:
        return _export_csv(STANDARD_REPORTS[name](invoices_df), f"{output}/{name}")

    with ThreadPoolExecutor(MAX_CONCURRENT_REPORTS) as pool:
        names = dict.fromkeys(reports or STANDARD_REPORTS)
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(export_report), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}


def export_sql(
    spark: SparkSession, invoices: str, statement: str, output: str
) -> Export:
    """Run a SQL query against the ``invoices`` view and write the result as CSV."""
    register_invoices(spark, invoices)
    return _export_csv(spark.sql(statement), output)


def list_files(spark: SparkSession, files: str, output: str) -> DataFrame:
    """List a directory's record files, latest period first, and log skipped files in ``unreadable_files``."""
    parsed = stored_files.parse_record_files(read_table(spark, files, "stored_files"))
    with cached(
        parsed.select(
            "object_key", "modified_at", "readable", *stored_files.LISTED_COLUMNS
        )
    ) as listing:
        open_output_table(spark, output, "unreadable_files").replace(
            stored_files.filter_unreadable_files(listing)
        )
        return stored_files.build_invoice_listing(listing)


def export_stats(spark: SparkSession, files: str, output: str) -> Export:
    """Export dashboard statistics for a directory of record files as a single JSON document."""
    parsed = stored_files.parse_record_files(read_table(spark, files, "stored_files"))
    stats = dashboard.build_stats_document(stored_files.to_dashboard_invoices(parsed))
    path = exports.write_json(stats, f"{output}/stats")
    return Export(path, spark.read.schema(stats.schema).json(path, mode="FAILFAST"))
