"""Plans for invoice store maintenance: upserts, loading, audits, revaluation and version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.jobs import maintenance
from wattledger.operators import review, stored_files, versions
from wattledger.schemas import RECORD_COLUMNS
from wattledger.scratch import scratch_folder
from wattledger.sources.store import open_output_table
from wattledger.sources.tables import load, table_path


def upsert_invoice_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the write log into a copy of the store and return each key's record with its merge action."""
    output_dir = scratch_folder(spark, "merged")
    maintenance.merge_writes(
        spark,
        table_path(data_dir, "invoice_writes"),
        output_dir,
        table_path(data_dir, "invoices"),
    )
    actions_df = (
        open_output_table(spark, output_dir, "merge_log").read().drop("write_id")
    )
    merged_df = (
        open_output_table(spark, output_dir, "invoices")
        .read()
        .join(actions_df, "record_key", "left")
    )
    return merged_df.select(
        "record_key",
        F.coalesce("merge_action", F.lit("untouched")).alias("merge_action"),
        "write_id",
        "vendor",
        "invoice_number",
        "period",
        "total_amount",
        "total_amount_usd",
        "current_pue",
        "processed_at",
    )


def compact_stored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the single-record JSON files into a typed invoice store and return its records."""
    output_dir = scratch_folder(spark, "loaded")
    maintenance.load_stored_files(
        spark, table_path(data_dir, "stored_files"), output_dir
    )
    return (
        open_output_table(spark, output_dir, "invoices")
        .read()
        .select("record_key", *RECORD_COLUMNS)
    )


def audit_stored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored files that would break a query or be omitted from the invoice list."""
    return stored_files.audit_files(load(spark, data_dir, "stored_files"))


def revalue_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the store at the latest exchange rates and return each record's old and new USD amounts."""
    input_paths = [
        table_path(data_dir, name) for name in ("invoices", "config_versions")
    ]
    revalued_df = maintenance.revalue(
        spark, *input_paths, scratch_folder(spark, "revalued")
    )
    return revalued_df.select(
        "record_key",
        "currency",
        "old_amount_usd",
        "usd_rate",
        "total_amount_usd",
        "status",
    )


def records_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored records by schema version and extraction model."""
    return review.records_by_version(load(spark, data_dir, "invoices"))


def current_version_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter records to the current schema version, for consumers that cannot handle older versions."""
    return review.filter_by_version(load(spark, data_dir, "invoices"))


def latest_per_vendor_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest write for each vendor and invoice number."""
    return versions.latest_per_vendor_invoice(load(spark, data_dir, "invoice_writes"))


def record_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that were overwritten by a different invoice with the same record key."""
    return versions.find_key_collisions(load(spark, data_dir, "invoice_writes"))


def invoice_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each record key, with the changes in each version."""
    return versions.build_version_history(load(spark, data_dir, "invoice_writes"))


def reissue_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link corrections and reissues into chains; only the last write in each chain should be paid."""
    return versions.build_reissue_chains(load(spark, data_dir, "invoice_writes"))
