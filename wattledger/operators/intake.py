"""File ingestion: upload requests, landed documents, arrival notifications and processing outcomes."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions import keys, strict_json
from wattledger.functions.columns import evaluate_once
from wattledger.functions.text import empty_to_null
from wattledger.operators.answers import ANSWER_ORDER, latest_per_document
from wattledger.operators.joins import asof_join, lookup_join
from wattledger.operators.ordering import latest_struct, latest_per_key

# Defaults for fields missing from an upload request, and how long its upload link stays valid.
DEFAULT_FILENAME = "upload.pdf"
DEFAULT_CONTENT_TYPE = "application/pdf"
UPLOAD_LINK_LIFETIME = datetime.timedelta(seconds=300)

FILE_KEYS = ("object_key", "bucket_name")
VERSION_ORDER = ("uploaded_at", "document_id")

# Bucket names and object keys stay VARIANT so that non-string values can be detected.
NOTIFICATION_ENTRIES_SCHEMA = "array<struct<s3: struct<bucket: struct<name: variant>, object: struct<key: variant>>>>"


def parse_upload_requests(requests: DataFrame) -> DataFrame:
    """Parse all upload requests. Well-formed ones are marked ``accepted`` and get a landing key and an expiry time."""

    def string_or_default(name: str, default: str) -> Column:
        value = strict_json.get_field("request", name)
        return F.when(F.isnull(value), default).otherwise(strict_json.as_string(value))

    upload_requests = requests.filter("http_method = 'POST' AND url_path = '/upload'")
    parsed = strict_json.with_parsed_json(
        upload_requests, "request", F.coalesce(empty_to_null("body"), F.lit("{}"))
    )
    object_key = F.when(
        strict_json.is_object("request"),
        keys.landing_key(string_or_default("filename", DEFAULT_FILENAME)),
    )
    is_accepted = F.isnotnull("object_key")
    return parsed.withColumn("object_key", object_key).select(
        "request_id",
        "requested_at",
        is_accepted.alias("accepted"),
        "object_key",
        F.when(
            is_accepted, string_or_default("content_type", DEFAULT_CONTENT_TYPE)
        ).alias("content_type"),
        F.when(is_accepted, F.col("requested_at") + F.lit(UPLOAD_LINK_LIFETIME)).alias(
            "expires_at"
        ),
        keys.is_supported("object_key").alias("supported"),
    )


def land_uploads(requests: DataFrame) -> DataFrame:
    """Apply :func:`parse_upload_requests` and flag requests that reuse an earlier request's object key."""
    uploads = parse_upload_requests(requests)
    # Join on the first request's id instead of the object key to avoid skew from common file names.
    first_requests = uploads.groupBy("object_key").agg(
        F.min(F.struct("requested_at", "request_id")).alias("first")
    )
    flagged = uploads.join(
        first_requests.select("first.request_id", F.lit(True).alias("is_first")),
        "request_id",
        "left",
    )
    reuses_key = F.when(F.col("accepted"), F.isnull("is_first"))
    return flagged.withColumn("reuses_key", reuses_key).drop("requested_at", "is_first")


def current_documents(documents: DataFrame) -> DataFrame:
    """Return the latest version of each file."""
    return latest_per_key(documents, FILE_KEYS, VERSION_ORDER)


def scan_documents(documents: DataFrame) -> DataFrame:
    """Return every landed document with its media type or file error, and whether it is the latest version."""
    landed = documents.filter(keys.is_in_landing_zone("object_key"))
    current = current_documents(landed).select(
        "document_id", F.lit(True).alias("is_current")
    )
    media = keys.media_type("object_key")
    return landed.join(current, "document_id", "left").select(
        "document_id",
        keys.source_file("bucket_name", "object_key").alias("source_file"),
        "size_bytes",
        keys.extension("object_key").alias("extension"),
        media["block_type"].alias("block_type"),
        media["media_subtype"].alias("media_subtype"),
        keys.file_error("object_key").alias("error"),
        F.isnotnull("is_current").alias("is_current"),
    )


def parse_file_notifications(events: DataFrame) -> DataFrame:
    """Return one row per landing-zone notification entry. Malformed payloads are skipped; duplicates are kept."""
    entries = F.try_variant_get(
        "notification", "$.Records", NOTIFICATION_ENTRIES_SCHEMA
    )
    return (
        strict_json.with_parsed_json(events, "notification", "payload")
        .select(
            "event_id", "sent_at", F.posexplode(entries).alias("record_index", "entry")
        )
        .select(
            "event_id",
            "record_index",
            "sent_at",
            strict_json.as_string("entry.s3.bucket.name").alias("bucket_name"),
            evaluate_once(
                keys.decode_key(strict_json.as_string("entry.s3.object.key"))
            ).alias("object_key"),
        )
        .filter(F.isnotnull("bucket_name") & keys.is_in_landing_zone("object_key"))
    )


def deduplicated_arrivals(events: DataFrame) -> DataFrame:
    """Apply :func:`parse_file_notifications` and deduplicate redelivered notifications."""
    return parse_file_notifications(events).distinct()


def find_unnotified_documents(documents: DataFrame, events: DataFrame) -> DataFrame:
    """Return current, processable documents with no notification since their upload; these won't be processed."""
    last_notified = (
        parse_file_notifications(events)
        .groupBy(*FILE_KEYS)
        .agg(F.max("sent_at").alias("last_announced_at"))
    )
    return (
        current_documents(documents.filter(keys.is_processable("object_key")))
        .join(last_notified, list(FILE_KEYS), "left")
        .filter("last_announced_at IS NULL OR last_announced_at < uploaded_at")
        .select(
            "document_id",
            "bucket_name",
            "object_key",
            "uploaded_at",
            "last_announced_at",
        )
    )


def with_notified_version(arrivals: DataFrame, documents: DataFrame) -> DataFrame:
    """Add to each arrival the ``document_id`` of the version that was current when the notification was sent."""
    landed = documents.filter(keys.is_in_landing_zone("object_key"))
    return asof_join(
        arrivals, landed, FILE_KEYS, "sent_at", "uploaded_at", "document_id"
    )


def arrival_attempts(
    events: DataFrame, documents: DataFrame, answers: DataFrame
) -> DataFrame:
    """Join each file arrival to its document version and to that version's latest answer.

    ``error`` identifies the first step that failed. A ``success`` row has no error and has its record's ``output_key``.
    Only the ids, timings, invoice numbers and rejection reasons of the parsed ``answers`` are shuffled.
    """
    arrivals = with_notified_version(deduplicated_arrivals(events), documents)
    pruned_answers = answers.select(
        "document_id", *ANSWER_ORDER, "duration_ms", "reason", "invoice_number"
    )
    error = F.coalesce(
        keys.file_error("object_key"),
        F.when(F.isnull("document_id"), "not_found").when(
            F.isnull("response_id"), "no_response"
        ),
        "reason",
    )
    success = F.isnull("error")
    output_key = F.when(success, keys.output_key(keys.record_key("invoice_number")))
    return (
        lookup_join(
            arrivals, latest_per_document(pruned_answers), "document_id", "left"
        )
        .withColumn("error", error)
        .withColumns({"success": success, "output_key": output_key})
        .drop("reason", "invoice_number")
    )


def latest_successful_responses(attempts: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the deduplicated responses to store: the latest successful one per output key."""
    latest_successes = latest_per_key(
        attempts.filter("success"), ["output_key"], ANSWER_ORDER
    )
    return latest_per_key(responses, ["response_id"], ANSWER_ORDER).join(
        latest_successes, "response_id", "left_semi"
    )


def batch_summary_aggregates(error_col: str) -> list[Column]:
    """Return aggregates for a batch's ``record_count``, ``failed_count`` (non-null ``error_col``) and ``message``."""
    record_count = F.count(F.lit(1))
    failed_count = F.count(error_col)
    return [
        record_count.alias("record_count"),
        failed_count.alias("failed_count"),
        _batch_message(record_count, failed_count),
    ]


def _batch_message(record_count: Column, failed_count: Column) -> Column:
    return (
        F.when(record_count == 0, "No records to process")
        .when(
            failed_count > 0,
            F.format_string("%d of %d record(s) failed", failed_count, record_count),
        )
        .otherwise(
            F.format_string("Successfully processed %d invoice(s)", record_count)
        )
        .alias("message")
    )


def batch_outcomes(events: DataFrame, attempts: DataFrame) -> DataFrame:
    """Summarize the record counts, status and errors of each notification, including empty ones."""
    # The collected list is bounded by the number of entries in the payload, which already fit in a single value.
    failures = F.collect_list(
        F.when(F.isnotnull("error"), F.struct("record_index", "error"))
    )
    events_and_attempts = events.select("event_id").unionByName(
        attempts, allowMissingColumns=True
    )
    record_count = F.count("record_index")
    failed_count = F.count("error")
    return events_and_attempts.groupBy("event_id").agg(
        record_count.alias("record_count"),
        failed_count.alias("failed_count"),
        F.when(record_count == 0, "empty")
        .when(failed_count > 0, "failed")
        .otherwise("ok")
        .alias("status"),
        _batch_message(record_count, failed_count),
        F.sort_array(failures)["error"].alias("errors"),
    )


def retry_backlog(documents: DataFrame, answers: DataFrame) -> DataFrame:
    """Return current, processable documents with no accepted answer, with attempt count and last rejection reason."""
    attempts = answers.select("document_id", *ANSWER_ORDER, "reason").distinct()
    history = attempts.groupBy("document_id").agg(
        F.count("*").alias("attempts"),
        F.count("reason").alias("rejections"),
        latest_struct(["responded_at", "reason"], ANSWER_ORDER).alias("last"),
    )
    return (
        current_documents(documents.filter(keys.is_processable("object_key")))
        .join(history, "document_id", "left")
        .filter(F.col("attempts").eqNullSafe(F.col("rejections")))
        .select(
            "document_id",
            "bucket_name",
            "object_key",
            "uploaded_at",
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            F.col("last.responded_at").alias("last_attempt_at"),
            F.coalesce("last.reason", F.lit("never_tried")).alias("last_reason"),
        )
    )
