"""Join the upload and response streams to measure upload-to-response latency.

A stream-stream outer join requires a watermark and would drop late rows, whereas an inner join needs no watermark.
Each upload is therefore recorded as unanswered on arrival, then upserted when the inner join finds a match.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions.columns import all_not_null
from wattledger.functions.dates import microseconds_between, milliseconds_between
from wattledger.functions.keys import is_processable
from wattledger.sources.store import open_output_table
from wattledger.streaming.runner import TriggerConfig, open_stream, start

# Number of salt buckets that spread a document's responses across tasks. Join state holds each upload once per bucket.
ANSWER_SALT_BUCKETS = 8

# The dashboard's refresh delay after an upload, and the maximum allowed processing time.
REFRESH_WAIT_MS = 8_000
PROCESSING_LIMIT_MS = 300_000


def match_answers(
    spark: SparkSession,
    documents: str,
    responses: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Track each processable upload's first response time in ``first_answers``, regardless of arrival order.

    IDs and timestamps are buffered in the join's keyed state, so a batch touches only its own documents and reads no
    table.
    """
    upload_stream = open_stream(spark, documents, "raw_documents", output, pace).filter(
        is_processable("object_key")
    )
    response_stream = open_stream(
        spark, responses, "model_responses", output, pace
    ).filter(all_not_null("raw_response"))
    uploads_df = upload_stream.select("document_id", "uploaded_at")
    salted_uploads_df = uploads_df.withColumn(
        "salt", F.explode(F.lit(list(range(ANSWER_SALT_BUCKETS))).cast("array<bigint>"))
    )
    # Derive the salt from the response's row index in its file so that it is deterministic across task retries.
    salted_responses_df = response_stream.selectExpr(
        "document_id",
        "responded_at",
        f"_metadata.row_index % {ANSWER_SALT_BUCKETS} AS salt",
    )
    updates_df = salted_uploads_df.join(
        salted_responses_df, ["document_id", "salt"]
    ).unionByName(uploads_df, allowMissingColumns=True)
    first_answers_table = open_output_table(spark, output, "first_answers")
    return start(
        updates_df,
        lambda batch: first_answers_table.add(_get_earliest_answers(batch.rows)),
        "latency",
        output,
        pace,
    )


def _get_earliest_answers(updates_df: DataFrame) -> DataFrame:
    valid_responded_at = F.when(
        F.col("responded_at") >= F.col("uploaded_at"), F.col("responded_at")
    )
    earliest_df = updates_df.groupBy("document_id", "uploaded_at").agg(
        F.min(valid_responded_at).alias("first_answer_at")
    )
    return earliest_df.withColumn(
        "promptness", microseconds_between("first_answer_at", "uploaded_at")
    )


def read_latencies(spark: SparkSession, output: str) -> DataFrame:
    """Return each upload's currently known latency and its ``speed``: before_refresh, in_time, late or unanswered."""
    latency = F.col("latency_ms")
    speed = (
        F.when(F.isnull(latency), "unanswered")
        .when(latency <= REFRESH_WAIT_MS, "before_refresh")
        .when(latency <= PROCESSING_LIMIT_MS, "in_time")
        .otherwise("late")
    )
    latencies_df = open_output_table(spark, output, "first_answers").read()
    latencies_df = latencies_df.withColumn(
        "latency_ms", milliseconds_between("uploaded_at", "first_answer_at")
    )
    return latencies_df.select(
        "document_id", "first_answer_at", "latency_ms", speed.alias("speed")
    )
