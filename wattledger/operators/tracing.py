"""Trace upload requests through the pipeline to the store and report each outcome."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.dates import microseconds_between, milliseconds_between
from wattledger.functions.keys import record_key
from wattledger.operators import intake
from wattledger.operators.answers import ANSWER_ORDER, filter_accepted
from wattledger.operators.joins import asof_join, lookup_join
from wattledger.operators.ordering import latest_per_key
from wattledger.scratch import materialize


def trace_uploads(
    requests: DataFrame, documents: DataFrame, events: DataFrame, answers: DataFrame
) -> DataFrame:
    """Join each accepted upload request to its document and latest accepted answer, and classify the outcome.

    The outcome, ``fate``, is the first match among never_landed, stored, overwritten (by ``kept_response_id``),
    rejected, unsupported, unannounced and unanswered. ``elapsed_ms`` is the latency from request to answer.
    """
    arrivals = intake.with_notified_version(
        intake.deduplicated_arrivals(events), documents
    )
    notified_documents = arrivals.select(
        "document_id", F.lit(True).alias("announced")
    ).distinct()
    traced = _with_landed_document(
        intake.parse_upload_requests(requests).filter("accepted"), documents
    )
    for lookup in (notified_documents, _select_answer_per_document(answers)):
        traced = lookup_join(traced, lookup, "document_id", "left")
    outcome = (
        F.when(F.isnull("document_id"), "never_landed")
        .when(F.col("response_id") == F.col("kept_response_id"), "stored")
        .when(F.isnotnull("response_id"), "overwritten")
        .when(F.isnotnull("reason"), "rejected")
        .when(~F.col("supported"), "unsupported")
        .when(F.isnull("announced"), "unannounced")
        .otherwise("unanswered")
    )
    return traced.select(
        *("request_id", "object_key", "document_id"),
        F.isnotnull("announced").alias("announced"),
        *("response_id", "record_key", "kept_response_id"),
        milliseconds_between("requested_at", "responded_at").alias("elapsed_ms"),
        outcome.alias("fate"),
    )


def _with_landed_document(uploads: DataFrame, documents: DataFrame) -> DataFrame:
    """Add the first document uploaded to each request's key while its URL was valid, breaking ties by lowest ID."""
    # Reverse the timestamp and ID order so the backward as-of join finds the first version at or after the request.
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    requests = uploads.select(
        "request_id", "object_key", "supported", "requested_at", "expires_at"
    )
    versions = documents.withColumns(
        {
            "countdown": microseconds_between("uploaded_at", epoch),
            "reversed_id": F.bitwise_not("document_id"),
        }
    )
    requests = requests.withColumn(
        "countdown", microseconds_between("requested_at", epoch)
    )
    matched = asof_join(
        requests, versions, ["object_key"], "countdown", "countdown", "reversed_id"
    )
    joined = matched.join(
        versions.select("reversed_id", "document_id", "uploaded_at"),
        "reversed_id",
        "left",
    )
    return joined.withColumn(
        "document_id",
        F.when(F.col("uploaded_at") <= F.col("expires_at"), F.col("document_id")),
    )


def _select_answer_per_document(answers: DataFrame) -> DataFrame:
    """Return each document's latest accepted answer and the response ID currently stored under its record key.

    Documents with only rejected answers have just the rejection ``reason``.
    """
    key = record_key("invoice_number").alias("record_key")
    validation_results = materialize(
        answers.select("document_id", *ANSWER_ORDER, "reason", key), "verdicts"
    )
    stored = latest_per_key(
        filter_accepted(validation_results), ["record_key"], ANSWER_ORDER
    )
    selected = latest_per_key(
        validation_results, ["document_id"], [F.isnull("reason"), *ANSWER_ORDER]
    )
    selected = selected.withColumns(
        {
            name: F.when(F.isnull("reason"), F.col(name))
            for name in (*ANSWER_ORDER, "record_key")
        }
    )
    return lookup_join(
        selected,
        stored.selectExpr("record_key", "response_id AS kept_response_id"),
        "record_key",
        "left",
    )
