"""Shared streaming utilities for sources, deduplication, checkpointing and triggers."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattledger.scratch import transient_scratch
from wattledger.session import configure
from wattledger.sources.filesystem import Location
from wattledger.sources.tables import stream_table


class TriggerConfig(NamedTuple):
    """Trigger settings. Without ``interval_seconds``, the query processes all available data and then stops."""

    interval_seconds: int | None = None
    files_per_batch: int | None = None


class MicroBatch(NamedTuple):
    """A micro-batch. Its ``label`` is stable across replays, so tables can use it as an idempotency key."""

    rows: DataFrame
    number: int
    label: str


def require_output_outside_source(
    spark: SparkSession, source: str, output: str
) -> None:
    """Raise ``ValueError`` if ``output`` is inside ``source``, since the stream would reprocess its own output."""
    if Location(spark, source).contains(Location(spark, output)):
        raise ValueError(f"The output {output} lies inside the input {source}.")


def open_stream(
    spark: SparkSession, source: str, schema_name: str, output: str, pace: TriggerConfig
) -> DataFrame:
    """Read the table at ``source`` as a stream, using the schema identified by ``schema_name``."""
    require_output_outside_source(spark, source, output)
    return stream_table(spark, source, schema_name, pace.files_per_batch)


def open_tick_stream(spark: SparkSession) -> DataFrame:
    """Return a stream that emits one row per trigger, for jobs that poll for their own input."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by ``id_column``, keeping the first row seen. The state holds only the distinct IDs.

    Streaming ``dropDuplicates`` has no map-side combine, so a heavily redelivered row would overload a single task.
    Each Arrow batch is therefore deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_ids = (
                batch[id_column].dictionary_encode(null_encoding="encode").indices
            )
            yield batch.take(np.unique(encoded_ids, return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )


def start(
    stream: DataFrame,
    batch_handler: Callable[[MicroBatch], None],
    name: str,
    output: str,
    pace: TriggerConfig,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` per micro-batch, resuming from its checkpoint under ``output``."""
    configure(stream.sparkSession)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with transient_scratch(batch_df.sparkSession, name):
            batch_handler(
                MicroBatch(batch_df, batch_id, f"{query_id or name}-{batch_id}")
            )

    interval = pace.interval_seconds
    trigger = (
        {"processingTime": f"{interval} seconds"}
        if interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(mode)
        .option("checkpointLocation", f"{output}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
