"""End-to-end streaming pipeline from arrival notifications through model extraction to stored records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattledger.jobs.intake import Extraction
from wattledger.models import CallPolicy, ModelFactory
from wattledger.operators import answers, curation, intake, model_calls, review
from wattledger.operators.ordering import latest_per_key
from wattledger.scratch import cached, materialize
from wattledger.sources.documents import lookup_announced_documents
from wattledger.sources.store import open_output_table
from wattledger.sources.tables import read_table
from wattledger.streaming.runner import (
    MicroBatch,
    TriggerConfig,
    deduplicate_stream,
    open_stream,
    start,
)

ARRIVAL_KEY_COLUMNS = ["event_id", "record_index"]

# Sort order for file arrivals; later ones supersede earlier ones.
ARRIVAL_ORDER = ["sent_at", *ARRIVAL_KEY_COLUMNS]

_RECORD_SUMMARY_COLUMNS = (
    "record_key",
    "bedrock_model_used",
    "total_amount_usd",
    "current_pue",
    "high_value",
    "pue_warning",
)


def extract_arrivals(
    spark: SparkSession,
    events: str,
    documents: str,
    configs: str,
    output: str,
    connect: ModelFactory,
    policy: CallPolicy = CallPolicy(),
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Send each arriving file to the model and upsert its record into ``invoices``, keeping the latest arrival per key.

    The model, rates and thresholds come from the configuration in effect when the notification was sent. Writes one row
    per file to ``arrival_outcomes`` and one per notification to ``notification_reports``; rejected responses also go to
    ``quarantine``. The bucket is never listed, so the cost of a batch is independent of bucket size.
    """
    extraction = Extraction(
        documents, open_output_table(spark, output, "arrival_answers"), connect, policy
    )

    def process_batch(batch: MicroBatch) -> None:
        configs_df = read_table(spark, configs, "config_versions")
        notifications_df = materialize(batch.rows, "notifications")
        files_df = lookup_announced_documents(
            intake.parse_file_notifications(notifications_df), documents
        )
        calls_df = extraction.answer_batch(
            model_calls.prepare_requests(files_df, configs_df, "sent_at"),
            ARRIVAL_KEY_COLUMNS,
            batch.label,
        )
        with cached(_assess_answers(calls_df, configs_df)) as curated_df:
            results = {
                "invoices": latest_per_key(
                    answers.filter_accepted(curated_df), ["record_key"], ARRIVAL_ORDER
                ),
                "quarantine": answers.filter_rejected(
                    curated_df.filter("obstacle IS NULL")
                ),
                "arrival_outcomes": _build_outcomes(curated_df),
                "notification_reports": intake.batch_outcomes(
                    notifications_df, curated_df
                ),
            }
            for table_name, df in results.items():
                open_output_table(spark, output, table_name).add(df, batch.label)

    events_df = open_stream(spark, events, "arrival_events", output, pace)
    return start(
        deduplicate_stream(events_df, "event_id"),
        process_batch,
        "extract",
        output,
        pace,
    )


def _assess_answers(calls_df: DataFrame, configs_df: DataFrame) -> DataFrame:
    responses_df = calls_df.drop("error").withColumns(
        {
            "response_id": F.xxhash64(*ARRIVAL_KEY_COLUMNS),
            "uploaded_at": F.col("sent_at"),
            "obstacle": F.nullif("status", F.lit("ready")),
        }
    )
    curated_df = curation.curate_responses(
        responses_df,
        configs_df,
        *ARRIVAL_ORDER,
        "obstacle",
        "high_value_usd",
        "pue_threshold"
    )
    return curated_df.withColumns(
        {"write_id": F.col("event_id"), "error": F.coalesce("obstacle", "reason")}
    )


def _build_outcomes(curated_df: DataFrame) -> DataFrame:
    flagged_df = curated_df.withColumns(
        review.threshold_flag_columns(F.col("high_value_usd"), F.col("pue_threshold"))
    )
    return flagged_df.withColumns(
        {
            name: F.when(F.isnull("error"), F.col(name))
            for name in _RECORD_SUMMARY_COLUMNS
        }
    )


def read_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Read the outcomes written by :func:`extract_arrivals`. ``is_stored`` flags those whose record is current."""
    outcomes_df = open_output_table(spark, output, "arrival_outcomes").read()
    latest_df = latest_per_key(
        outcomes_df.filter("error IS NULL"), ["record_key"], ARRIVAL_ORDER
    )
    flagged_df = outcomes_df.join(
        latest_df.select(*ARRIVAL_KEY_COLUMNS, F.lit(True).alias("is_stored")),
        ARRIVAL_KEY_COLUMNS,
        "left",
    )
    lineage_columns = (*ARRIVAL_KEY_COLUMNS, "object_key", "document_id", "config_id")
    return flagged_df.fillna(False, "is_stored").select(
        *lineage_columns, "error", "is_stored", "duration_ms", *_RECORD_SUMMARY_COLUMNS
    )
