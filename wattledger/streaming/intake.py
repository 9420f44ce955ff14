"""Streaming jobs for uploaded documents, arrival notifications and model responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions.keys import LANDING_PREFIX
from wattledger.jobs.intake import Extraction, write_assessed_records
from wattledger.models import CallPolicy, ModelFactory
from wattledger.operators import answers, curation, intake, model_calls
from wattledger.scratch import cached
from wattledger.sources import folders
from wattledger.sources.documents import list_documents, replace_content_with_file_path
from wattledger.sources.store import open_output_table
from wattledger.sources.tables import read_table
from wattledger.streaming.runner import (
    MicroBatch,
    TriggerConfig,
    deduplicate_stream,
    open_stream,
    require_output_outside_source,
    start,
    open_tick_stream,
)


def ingest(
    spark: SparkSession,
    documents: str,
    configs: str,
    output: str,
    connect: ModelFactory,
    policy: CallPolicy = CallPolicy(),
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Run the model on each new document, writing to ``model_responses`` and then ``invoices`` or ``quarantine``.

    ``documents`` is a documents table or a bucket root. A bucket is listed on every trigger, and each file version is
    treated as a new document. The configuration in effect at upload time determines both the model and the rates, and
    the latest upload is kept for each invoice number. A replayed batch reuses its stored responses to avoid paying for
    the same model calls again.
    """
    extraction = Extraction(
        documents, open_output_table(spark, output, "model_responses"), connect, policy
    )

    def process_documents(documents_df: DataFrame, batch_label: str) -> None:
        configs_df = read_table(spark, configs, "config_versions")
        responses_df = extraction.answer_batch(
            model_calls.build_requests(documents_df, configs_df),
            ["document_id"],
            batch_label,
        )
        if responses_df.inputFiles():
            with cached(
                curation.curate_responses(responses_df, configs_df)
            ) as assessed_df:
                write_assessed_records(assessed_df, output)

    def poll_bucket(tick: MicroBatch) -> None:
        attempted_df = extraction.answers.read()
        process_documents(
            list_documents(spark, documents).join(
                attempted_df, "document_id", "left_anti"
            ),
            tick.label,
        )

    if folders.is_bucket(spark, documents):
        require_output_outside_source(spark, f"{documents}/{LANDING_PREFIX}", output)
        return start(
            open_tick_stream(spark), poll_bucket, "ingest-bucket", output, pace
        )
    stream = replace_content_with_file_path(
        open_stream(spark, documents, "raw_documents", output, pace)
    )
    return start(
        stream,
        lambda batch: process_documents(batch.rows, batch.label),
        "ingest",
        output,
        pace,
    )


def curate(
    spark: SparkSession,
    responses: str,
    configs: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Curate incoming responses into ``invoices`` and ``quarantine``, reloading the configuration for each batch."""
    version_counts_table = open_output_table(spark, output, "version_counts")

    def process_batch(batch: MicroBatch) -> None:
        with cached(
            curation.curate_responses(
                batch.rows, read_table(spark, configs, "config_versions")
            )
        ) as assessed_df:
            write_assessed_records(assessed_df, output)
            counts_df = (
                answers.filter_accepted(assessed_df)
                .groupBy("record_key")
                .agg(F.count("*").alias("versions"))
            )
            version_counts_table.add(counts_df, batch.label)

    stream = open_stream(spark, responses, "model_responses", output, pace)
    return start(
        deduplicate_stream(stream, "response_id"), process_batch, "curate", output, pace
    )


def read_curated(spark: SparkSession, output: str) -> DataFrame:
    """Read the invoices written by :func:`curate`, with each key's accepted response count as ``version_count``."""
    invoices_df = (
        open_output_table(spark, output, "invoices")
        .read()
        .withColumnRenamed("write_id", "response_id")
    )
    counts_by_key = (
        open_output_table(spark, output, "version_counts").read().groupBy("record_key")
    )
    return invoices_df.join(
        counts_by_key.agg(F.sum("versions").alias("version_count")),
        "record_key",
        "left",
    )


def count_outcomes(
    spark: SparkSession,
    responses: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Count responses by day and outcome in ``daily_outcomes``, and write ``quarantine`` and ``batch_reports``."""
    daily_outcomes_table = open_output_table(spark, output, "daily_outcomes")

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as validation_df:
            open_output_table(spark, output, "quarantine").add(
                answers.filter_rejected(validation_df)
            )
            report_df = validation_df.agg(
                F.lit(batch.number).alias("batch_id"),
                *intake.batch_summary_aggregates("reason"),
            )
            open_output_table(spark, output, "batch_reports").add(
                report_df, batch.label
            )
            daily_outcomes_table.replace(
                _merge_daily_totals(validation_df, daily_outcomes_table.read()),
                batch.label,
            )

    # Validate before deduplicating so that the text of accepted responses is never shuffled.
    stream = open_stream(spark, responses, "model_responses", output, pace)
    validation_stream = answers.select_validation_results(answers.parse_answers(stream))
    return start(
        deduplicate_stream(validation_stream, "response_id"),
        process_batch,
        "outcomes",
        output,
        pace,
    )


def _merge_daily_totals(
    validation_df: DataFrame, daily_totals_df: DataFrame
) -> DataFrame:
    increments_df = validation_df.select(
        F.col("responded_at").cast("date").alias("response_date"),
        F.coalesce("reason", F.lit("accepted")).alias("outcome"),
        F.lit(1).alias("answers"),
        F.col("duration_ms").alias("total_duration_ms"),
        F.col("duration_ms").alias("max_duration_ms"),
    )
    return (
        increments_df.unionByName(daily_totals_df)
        .groupBy("response_date", "outcome")
        .agg(
            F.sum("answers").alias("answers"),
            F.sum("total_duration_ms").alias("total_duration_ms"),
            F.max("max_duration_ms").alias("max_duration_ms"),
        )
    )


def register_arrivals(
    spark: SparkSession, events: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Track each landed file's notification count and first and last notification times in ``arrival_register``."""
    notification_stream = open_stream(spark, events, "arrival_events", output, pace)
    files_df = intake.parse_file_notifications(
        deduplicate_stream(notification_stream, "event_id")
    )
    arrivals_df = files_df.groupBy(*intake.FILE_KEYS).agg(
        F.count("*").alias("arrivals"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )
    arrivals_table = open_output_table(spark, output, "arrival_register")
    return start(
        arrivals_df,
        lambda batch: arrivals_table.add(batch.rows),
        "arrivals",
        output,
        pace,
        mode="update",
    )
