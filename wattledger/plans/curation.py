"""Plans for each curation step from raw model response to curated record, plus the end-to-end pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.jobs import intake
from wattledger.operators import answers, configuration, curation, doubts
from wattledger.schemas import NUMBER_FIELDS, RECORD_COLUMNS, TEXT_FIELDS
from wattledger.scratch import scratch_folder
from wattledger.sources.store import open_output_table
from wattledger.sources.tables import load, table_path


def _deduplicate_answers(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``response_id`` and ``columns``, then deduplicate. Projecting first avoids shuffling the raw text."""
    return rows.select("response_id", *columns).distinct()


def _load_usable_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return answers.parse_answers(load(spark, data_dir, "model_responses")).filter(
        "status = 'ok'"
    )


def _load_converted_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted_df = answers.filter_accepted(
        answers.parse_answers(load(spark, data_dir, "model_responses"))
    )
    return curation.convert_to_usd(
        accepted_df, load(spark, data_dir, "config_versions")
    )


def isolate_response_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON text from each response, with a status indicating whether it is a usable JSON object."""
    return _deduplicate_answers(
        answers.parse_response_json(load(spark, data_dir, "model_responses")),
        "json_text",
        "status",
    )


def audit_response_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing, null and unexpected keys in each usable response."""
    return answers.audit_keys(load(spark, data_dir, "model_responses"))


def normalize_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the amounts and energy metrics in each usable response, with a warning for every dropped value."""
    return _deduplicate_answers(
        _load_usable_answers(spark, data_dir),
        *NUMBER_FIELDS,
        F.col("number_warnings").alias("warnings")
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable response's invoice date as an ISO string and a date; keep and flag unparseable values."""
    return _deduplicate_answers(
        _load_usable_answers(spark, data_dir),
        "invoice_date_text",
        "invoice_date",
        "bad_date",
    )


def normalize_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each usable response's billing period to yyyy-MM; keep and flag unparseable values."""
    return _deduplicate_answers(
        _load_usable_answers(spark, data_dir), "period", "bad_period"
    )


def normalize_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the vendor, invoice number, currency and location in each usable response."""
    return _deduplicate_answers(_load_usable_answers(spark, data_dir), *TEXT_FIELDS)


def quarantine_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid responses to a quarantine table and return them with their rejection reasons."""
    output_dir = scratch_folder(spark, "quarantine")
    intake.quarantine(spark, table_path(data_dir, "model_responses"), output_dir)
    quarantine_df = open_output_table(spark, output_dir, "quarantine").read()
    return quarantine_df.select(
        "response_id", "source_file", "reason", "missing_fields"
    )


def load_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every configured exchange rate with its validity interval."""
    return configuration.exchange_rates(load(spark, data_dir, "config_versions"))


def convert_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each accepted response's total to USD at the point-in-time rate, or report why conversion failed."""
    conversion_columns = [
        "config_id",
        "currency",
        "total_amount",
        "usd_rate",
        "total_amount_usd",
    ]
    return _deduplicate_answers(
        _load_converted_answers(spark, data_dir),
        *conversion_columns,
        F.col("usd_status").alias("status")
    )


def collect_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality warnings for each accepted response, in the order they are raised."""
    checked_df = curation.collect_warnings(_load_converted_answers(spark, data_dir))
    return _deduplicate_answers(
        checked_df,
        "data_quality_warnings",
        F.size("data_quality_warnings").alias("warning_count"),
    )


def warning_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each accepted response's warnings with the triggering value and, for cross-checks, the discrepancy."""
    return doubts.collect_warning_evidence(
        curation.collect_warnings(_load_converted_answers(spark, data_dir))
    )


def curate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate all responses into an invoice store and a quarantine table, and return the stored invoices."""
    output_dir = scratch_folder(spark, "curated")
    intake.curate(
        spark,
        table_path(data_dir, "model_responses"),
        table_path(data_dir, "config_versions"),
        output_dir,
    )
    invoices_df = open_output_table(spark, output_dir, "invoices").read()
    return invoices_df.select(
        "record_key",
        F.col("write_id").alias("response_id"),
        *RECORD_COLUMNS,
        "invoice_date_text"
    )


def extraction_quality_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rejections, warnings and processing time by extraction model and month."""
    curated_df = curation.curate_responses(
        load(spark, data_dir, "model_responses"),
        load(spark, data_dir, "config_versions"),
    )
    return curation.quality_by_model(curated_df)
