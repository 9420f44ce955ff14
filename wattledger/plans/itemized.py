"""Plans for line items, payment terms and migrating invoices from the legacy itemized schema."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.columns import all_not_null
from wattledger.jobs import maintenance
from wattledger.operators import itemized, payments
from wattledger.schemas import REQUIRED_FIELDS
from wattledger.scratch import scratch_folder
from wattledger.sources.store import open_output_table
from wattledger.sources.tables import load, table_path

REPORT_DATE = datetime.date(2026, 1, 1)


def explode_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode invoices into one row per extracted line item."""
    return itemized.explode_lines(load(spark, data_dir, "itemized_invoices"))


def fill_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing quantities and unit prices, and add a single line item for invoices that have none."""
    return itemized.impute_lines(load(spark, data_dir, "itemized_invoices"))


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each invoice's line items, subtotal, tax and total reconcile."""
    return itemized.reconcile(load(spark, data_dir, "itemized_invoices"))


def line_item_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and unit prices by billed service and currency."""
    return itemized.spend_by_service(load(spark, data_dir, "itemized_invoices"))


def infer_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's due date, either as stated or inferred from its payment terms."""
    due_dates_df = payments.with_due_dates(load(spark, data_dir, "itemized_invoices"))
    return due_dates_df.select("extraction_id", "net_days", "due_date", "due_source")


def infer_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's payment status, either as stated or inferred from its payment note."""
    status_df = payments.with_payment_status(load(spark, data_dir, "itemized_invoices"))
    return status_df.select("extraction_id", "payment_status", "status_source")


def payables_aging(
    spark: SparkSession, data_dir: str, report_date: datetime.date = REPORT_DATE
) -> DataFrame:
    """Aggregate outstanding payables by vendor and aging bucket."""
    return payments.payables_aging(
        load(spark, data_dir, "itemized_invoices"), report_date
    )


def migrate_itemized_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate itemized invoices to the current schema and return the stored records with a completeness flag."""
    output_dir = scratch_folder(spark, "migrated")
    input_paths = [
        table_path(data_dir, name) for name in ("itemized_invoices", "config_versions")
    ]
    maintenance.migrate_itemized(spark, *input_paths, output_dir)
    invoices_df = open_output_table(spark, output_dir, "invoices").read()
    return invoices_df.select(
        "record_key",
        F.col("write_id").alias("extraction_id"),
        "vendor",
        "invoice_number",
        "invoice_date",
        "currency",
        "total_amount",
        "tax_amount",
        "usd_rate",
        "total_amount_usd",
        all_not_null(*REQUIRED_FIELDS).alias("complete"),
    )
