"""Plans that run each streaming query over all available input and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattledger.jobs.intake import build_stub_model
from wattledger.models import OFFLINE_POLICY
from wattledger.schemas import RECORD_COLUMNS
from wattledger.scratch import scratch_folder
from wattledger.sources.store import open_output_table
from wattledger.sources.tables import table_path
from wattledger.streaming import extraction, intake, latency, records


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    stream: Callable[..., StreamingQuery],
    *tables: str,
    **options
) -> str:
    """Run a streaming query over the named tables until it terminates and return its new output directory."""
    output_dir = scratch_folder(spark, stream.__name__)
    stream(
        spark, *[table_path(data_dir, table) for table in tables], output_dir, **options
    ).awaitTermination()
    return output_dir


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream documents through the offline stub model into the store and return each document's outcome."""
    tables = ("raw_documents", "config_versions")
    output_dir = _run_stream_to_completion(
        spark,
        data_dir,
        intake.ingest,
        *tables,
        connect=build_stub_model(spark, data_dir),
        policy=OFFLINE_POLICY
    )
    reasons_df = (
        open_output_table(spark, output_dir, "quarantine")
        .read()
        .select("response_id", "reason")
    )
    responses_df = (
        open_output_table(spark, output_dir, "model_responses")
        .read()
        .join(reasons_df, "response_id", "left")
    )
    outcome = F.coalesce("reason", F.lit("accepted")).alias("outcome")
    return responses_df.select(
        "document_id", "object_key", "model_id", outcome, "error"
    )


def stream_extract_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream notifications, extract each referenced file with the stub model and store its record; return the outcomes."""
    tables = ("arrival_events", "raw_documents", "config_versions")
    model_factory = build_stub_model(spark, data_dir)
    output_dir = _run_stream_to_completion(
        spark,
        data_dir,
        extraction.extract_arrivals,
        *tables,
        connect=model_factory,
        policy=OFFLINE_POLICY
    )
    return extraction.read_outcomes(spark, output_dir)


def stream_curate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the response stream and return the stored invoices with the version count for each key."""
    output_dir = _run_stream_to_completion(
        spark, data_dir, intake.curate, "model_responses", "config_versions"
    )
    return intake.read_curated(spark, output_dir).select(
        "record_key",
        "response_id",
        "config_id",
        "vendor",
        "invoice_number",
        "period",
        "currency",
        "total_amount",
        "usd_rate",
        "total_amount_usd",
        "data_quality_warnings",
        "version_count",
    )


def stream_daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected responses per day from the response stream."""
    output_dir = _run_stream_to_completion(
        spark, data_dir, intake.count_outcomes, "model_responses"
    )
    return open_output_table(spark, output_dir, "daily_outcomes").read()


def stream_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the registry of landed files from the notification stream."""
    output_dir = _run_stream_to_completion(
        spark, data_dir, intake.register_arrivals, "arrival_events"
    )
    return open_output_table(spark, output_dir, "arrival_register").read()


def stream_upload_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the upload and response streams to compute the latency from each upload to its first response."""
    output_dir = _run_stream_to_completion(
        spark, data_dir, latency.match_answers, "raw_documents", "model_responses"
    )
    return latency.read_latencies(spark, output_dir)


def stream_upsert_invoice_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of invoice writes and return the resulting store."""
    output_dir = _run_stream_to_completion(
        spark, data_dir, records.upsert, "invoice_writes"
    )
    return (
        open_output_table(spark, output_dir, "invoices")
        .read()
        .select("record_key", "write_id", *RECORD_COLUMNS)
    )


def stream_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain totals by vendor, period and currency from the stream of invoice writes."""
    return records.read_figures(
        spark,
        _run_stream_to_completion(
            spark, data_dir, records.keep_figures, "invoice_writes"
        ),
    )


def stream_pue_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open and cleared PUE alerts raised from the stream of invoice writes."""
    output_dir = _run_stream_to_completion(
        spark, data_dir, records.alert_on_pue, "invoice_writes"
    )
    return open_output_table(spark, output_dir, "pue_alerts").read()
