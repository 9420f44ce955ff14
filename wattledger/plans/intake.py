"""Plans for uploads, arrival events, model calls and rule-based invoice extraction."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs import intake as jobs
from wattledger.models import OFFLINE_POLICY
from wattledger.operators import answers, captions, intake, model_calls, tracing
from wattledger.scratch import scratch_folder
from wattledger.sources.documents import list_documents
from wattledger.sources.store import open_output_table
from wattledger.sources.tables import load, table_path


def _load_parsed_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return answers.parse_answers(load(spark, data_dir, "model_responses"))


def land_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the object key for each upload request and flag overwrites of earlier uploads."""
    return intake.land_uploads(load(spark, data_dir, "api_requests"))


def scan_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file with its media type or the reason it is unreadable."""
    return intake.scan_documents(
        list_documents(spark, table_path(data_dir, "raw_documents"))
    )


def decode_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode arrival notifications into deduplicated file arrivals."""
    return intake.deduplicated_arrivals(load(spark, data_dir, "arrival_events"))


def unannounced_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files with no matching arrival notification."""
    return intake.find_unnotified_documents(
        load(spark, data_dir, "raw_documents"), load(spark, data_dir, "arrival_events")
    )


def build_model_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model settings for each readable document's extraction request."""
    documents_df = load(spark, data_dir, "raw_documents")
    configs_df = load(spark, data_dir, "config_versions")
    requests_df = model_calls.build_requests(documents_df, configs_df)
    return requests_df.select(
        "document_id",
        "media_subtype",
        "config_id",
        "status",
        *model_calls.MODEL_SETTINGS
    )


def extract_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send every readable document to the offline stub model and return the stored responses."""
    output_dir = scratch_folder(spark, "extracted")
    input_paths = [
        table_path(data_dir, name) for name in ("raw_documents", "config_versions")
    ]
    jobs.extract(
        spark,
        *input_paths,
        output_dir,
        jobs.build_stub_model(spark, data_dir),
        OFFLINE_POLICY
    )
    responses_df = open_output_table(spark, output_dir, "model_responses").read()
    config_columns = ("config_id", "model_id", "prompt_version")
    return responses_df.select(
        "document_id", "object_key", *config_columns, "raw_response", "error"
    )


def process_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the files in the arrival notifications into stored records and return each file's outcome."""
    output_dir = scratch_folder(spark, "arrivals")
    table_names = (
        "arrival_events",
        "raw_documents",
        "model_responses",
        "config_versions",
    )
    jobs.process_arrivals(
        spark, *[table_path(data_dir, name) for name in table_names], output_dir
    )
    return open_output_table(spark, output_dir, "outcomes").read().drop("duration_ms")


def batch_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failed file count and failure reasons for each notification."""
    events_df = load(spark, data_dir, "arrival_events")
    attempts_df = intake.arrival_attempts(
        events_df,
        load(spark, data_dir, "raw_documents"),
        _load_parsed_answers(spark, data_dir),
    )
    return intake.batch_outcomes(events_df, attempts_df)


def retry_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that have no accepted response yet."""
    return intake.retry_backlog(
        load(spark, data_dir, "raw_documents"), _load_parsed_answers(spark, data_dir)
    )


def trace_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each accepted upload request progressed through landing, notification, extraction and storage."""
    log_dfs = [
        load(spark, data_dir, name)
        for name in ("api_requests", "raw_documents", "arrival_events")
    ]
    return tracing.trace_uploads(*log_dfs, _load_parsed_answers(spark, data_dir))


def extract_labelled_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text that follows each field label in each document."""
    return captions.labelled_fields(
        load(spark, data_dir, "raw_documents"), load(spark, data_dir, "field_labels")
    )


def infer_document_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each document's city, country and currency from its letterhead and currency symbols."""
    return captions.infer_origin(
        load(spark, data_dir, "raw_documents"), load(spark, data_dir, "country_names")
    )


def extract_invoices_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a typed record from each document using field label rules instead of a model."""
    table_names = ("raw_documents", "field_labels", "country_names")
    return captions.invoices_by_rules(
        *[load(spark, data_dir, name) for name in table_names]
    )


def compare_rules_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-field agreement between rule-based and model-based extraction."""
    return captions.compare_with_model(
        extract_invoices_by_rules(spark, data_dir),
        _load_parsed_answers(spark, data_dir),
    )
