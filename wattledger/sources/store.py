"""Output tables of batch and streaming jobs. Each is stored under the output folder in a sub-folder named after it."""

from typing import NamedTuple

from pyspark.sql import SparkSession

from wattledger.schemas import INVOICE_TIME, RECORD_SCHEMA, TABLE_SCHEMAS
from wattledger.sources.commits import KeyedTable, SummedTable, Table


class TableSpec(NamedTuple):
    """A table's schema, optional key columns, and how rows with the same key are merged (ranked or summed)."""

    schema: str
    keys: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    summed: bool = False


OUTPUT_TABLES = {
    # The invoice store. write_id identifies the write, response, notification or extraction that produced the record,
    # invoice_date_text preserves an unparseable date, extra_fields holds a response's other keys as JSON, and
    # config_id identifies the deployment used to curate the response.
    "invoices": TableSpec(
        f"record_key string, write_id bigint, {RECORD_SCHEMA}, "
        "invoice_date_text string, extra_fields string, config_id bigint, version_time string",
        keys=("record_key",),
        order=(INVOICE_TIME, "write_id"),
    ),
    # Model responses that could not be converted to invoices.
    "quarantine": TableSpec(
        "response_id bigint, source_file string, reason string, missing_fields array<string>, "
        "document_id bigint, responded_at timestamp_ntz, raw_response string",
        keys=("response_id",),
    ),
    # The latest extraction model call for each document.
    "model_responses": TableSpec(
        f"{TABLE_SCHEMAS['model_responses']}, "
        "config_id bigint, model_id string, prompt_version string, error string, uploaded_at timestamp_ntz",
        keys=("document_id",),
    ),
    # The outcome and response latency of each file arrival.
    "outcomes": TableSpec(
        "event_id bigint, record_index int, object_key string, document_id bigint, success boolean, "
        "output_key string, error string, duration_ms int",
        keys=("event_id", "record_index"),
    ),
    # The extraction model call for each file arrival, or the status explaining why it was skipped.
    "arrival_answers": TableSpec(
        "event_id bigint, record_index int, sent_at timestamp_ntz, document_id bigint, bucket_name string, "
        "object_key string, config_id bigint, model_id string, prompt_version string, status string, "
        "responded_at timestamp_ntz, duration_ms int, raw_response string, error string"
    ),
    # The outcomes of those calls, with flags for the business thresholds that the record exceeded.
    "arrival_outcomes": TableSpec(
        "event_id bigint, record_index int, sent_at timestamp_ntz, object_key string, document_id bigint, "
        "config_id bigint, error string, duration_ms int, record_key string, bedrock_model_used string, "
        "total_amount_usd double, current_pue double, high_value boolean, pue_warning boolean"
    ),
    # Failed file counts and errors per notification.
    "notification_reports": TableSpec(
        "event_id bigint, record_count bigint, failed_count bigint, status string, message string, errors array<string>"
    ),
    # The action taken by the latest merge for each incoming key.
    "merge_log": TableSpec("record_key string, merge_action string, write_id bigint"),
    # Record files skipped by the latest folder scan.
    "unreadable_files": TableSpec("object_key string, modified_at timestamp_ntz"),
    # Accepted response counts per key and micro-batch.
    "version_counts": TableSpec("record_key string, versions bigint"),
    # Total and rejected response counts per micro-batch.
    "batch_reports": TableSpec(
        "batch_id bigint, record_count bigint, failed_count bigint, message string"
    ),
    # Response counts and durations per day and outcome.
    "daily_outcomes": TableSpec(
        "response_date date, outcome string, answers bigint, total_duration_ms bigint, max_duration_ms int"
    ),
    # Notification count and first and last notification times per landed file.
    "arrival_register": TableSpec(
        "bucket_name string, object_key string, arrivals bigint, "
        "first_sent_at timestamp_ntz, last_sent_at timestamp_ntz",
        keys=("bucket_name", "object_key"),
    ),
    # Invoices that exceeded their PUE cap at least once.
    "pue_alerts": TableSpec(
        "vendor string, invoice_number string, alert_state string, breach_writes bigint, first_breach_at string, "
        "write_id bigint, current_pue double, pue_cap double",
        keys=("vendor", "invoice_number"),
    ),
    # The dashboard's running totals, unrounded.
    "figures": TableSpec(
        "dimension string, group_value string, invoice_count bigint, total_usd double, total_kwh double",
        keys=("dimension", "group_value"),
        summed=True,
    ),
    # The first response per upload. promptness is the negated latency in microseconds, so the earliest ranks highest.
    "first_answers": TableSpec(
        "document_id bigint, uploaded_at timestamp_ntz, first_answer_at timestamp_ntz, promptness bigint",
        keys=("document_id",),
        order=("promptness",),
    ),
}


def open_table(spark: SparkSession, path: str, name: str) -> Table:
    """Open the table at ``path`` using the spec for ``name``. The table doesn't have to exist yet."""
    schema, keys, order, summed = OUTPUT_TABLES[name]
    if summed:
        return SummedTable(spark, path, schema, keys)
    return (
        KeyedTable(spark, path, schema, keys, order)
        if keys
        else Table(spark, path, schema)
    )


def open_output_table(spark: SparkSession, output_dir: str, name: str) -> Table:
    """Open the table ``name`` in a job's output folder."""
    return open_table(spark, f"{output_dir.rstrip('/')}/{name}", name)
