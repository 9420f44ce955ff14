"""Jobs that backfill and restate an invoice store from existing records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.operators import curation, itemized, stored_files, versions
from wattledger.schemas import INVOICE_TIME
from wattledger.scratch import cached
from wattledger.sources.store import open_output_table
from wattledger.sources.tables import read_table


def merge_writes(
    spark: SparkSession, writes: str, output: str, start_from: str | None = None
) -> None:
    """Upsert a write log into ``invoices`` and record the merge action for each key in ``merge_log``.

    A store that doesn't exist yet is initialized from the invoices at ``start_from``. The merge itself writes only
    changed records in one atomic commit, so an interrupted run stores either all of them or none.
    """
    store = open_output_table(spark, output, "invoices")
    if start_from and not store.live():
        store.add(read_table(spark, start_from, "invoices"))
    existing = store.read().withColumn("processed_at", F.expr(INVOICE_TIME))
    with cached(
        versions.plan_merge(existing, read_table(spark, writes, "invoice_writes"))
    ) as merge_plan:
        open_output_table(spark, output, "merge_log").replace(merge_plan)
        store.add(merge_plan.filter("merge_action <> 'stale'"))


def revalue(spark: SparkSession, invoices: str, configs: str, output: str) -> DataFrame:
    """Restate all records in ``invoices`` at the latest exchange rates; return them with their previous amounts.

    The input and output may be the same store. Records added to the output by concurrent writers are left unchanged.
    """
    store = open_output_table(spark, output, "invoices")
    snapshot = store.live()
    restated = curation.revalue(
        read_table(spark, invoices, "invoices"),
        read_table(spark, configs, "config_versions"),
    )
    store.restate(snapshot, restated)
    return restated


def migrate_itemized(
    spark: SparkSession, extractions: str, configs: str, output: str
) -> None:
    """Merge invoices with the legacy itemized schema into ``invoices``, converting amounts to USD."""
    records = itemized.migrate(
        read_table(spark, extractions, "itemized_invoices"),
        read_table(spark, configs, "config_versions"),
    )
    open_output_table(spark, output, "invoices").add(records)


def load_stored_files(spark: SparkSession, files: str, output: str) -> None:
    """Merge a directory of single-record JSON files into ``invoices`` and log skipped files in ``unreadable_files``.

    Records are versioned by file modification time, so a rewritten file supersedes the record loaded from it earlier.
    """
    with cached(
        stored_files.parse_record_files(read_table(spark, files, "stored_files"))
    ) as parsed:
        open_output_table(spark, output, "unreadable_files").replace(
            stored_files.filter_unreadable_files(parsed)
        )
        open_output_table(spark, output, "invoices").add(
            stored_files.to_typed_records(parsed)
        )


def compact(spark: SparkSession, output: str, table: str = "invoices") -> list[str]:
    """Compact an output table into a single commit; return the superseded subdirectories, which can now be expired."""
    target = open_output_table(spark, output, table)
    target.compact()
    return target.superseded()
