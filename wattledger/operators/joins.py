"""Skew-resistant joins that scale linearly even when one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.operators.ordering import (
    ROW_ID_COLUMN,
    SLICE_ID_COLUMN,
    sort_into_slices,
)
from wattledger.session import configure


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a computed lookup ``table`` with one row per key.

    Spark broadcasts the table if it is small at runtime, and otherwise splits each skewed partition of ``rows`` across
    several tasks. Splitting requires both sides to come directly from a shuffle. That isn't the case for a table just
    grouped by the join keys, so the rebalance hint forces one.
    """
    configure(rows.sparkSession)
    return rows.join(table.hint("rebalance"), keys, how)


def asof_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_time: str,
    version_time: str,
    version_id: str,
) -> DataFrame:
    """Add to each event the ``version_id`` of its key's latest version at or before the event time, or null if none.

    Keys and times must not be null. Ties on version time are broken by id. To avoid a many-to-many join, events and
    versions are unioned and sorted, and the version id is forward-filled from within the event's slice or, failing
    that, from an earlier slice.
    """
    event_rows = events.select(
        F.struct(*keys).alias("key"),
        F.col(event_time).alias("time"),
        F.lit(True).alias("is_event"),
        F.xxhash64(*events.columns).alias("tie"),
        F.struct(*[column for column in events.columns if column not in keys]).alias(
            "event"
        ),
    )
    version_rows = versions.select(
        F.struct(*keys).alias("key"),
        F.col(version_time).alias("time"),
        F.lit(False).alias("is_event"),
        F.col(version_id).alias("tie"),
    )
    combined = event_rows.unionByName(version_rows, allowMissingColumns=True)
    sliced = sort_into_slices(
        combined, [*[f"key.{key}" for key in keys], "time", "is_event", "tie"]
    )

    version = F.when(~F.col("is_event"), F.col("tie"))
    preceding_window = Window.orderBy(SLICE_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_versions = (
        sliced.groupBy(SLICE_ID_COLUMN)
        .agg(
            F.max_by(
                F.struct("key", "tie"), F.when(~F.col("is_event"), F.col(ROW_ID_COLUMN))
            ).alias("last")
        )
        .select(
            SLICE_ID_COLUMN,
            F.last("last", ignorenulls=True).over(preceding_window).alias("inherited"),
        )
    )
    fill_window = (
        Window.partitionBy(SLICE_ID_COLUMN, "key")
        .orderBy(ROW_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched_version = F.coalesce(
        "own", F.when(F.col("inherited.key") == F.col("key"), F.col("inherited.tie"))
    )
    return (
        sliced.withColumn("own", F.last(version, ignorenulls=True).over(fill_window))
        .filter("is_event")
        .join(F.broadcast(preceding_versions), SLICE_ID_COLUMN)
        .select("event.*", "key.*", matched_version.alias(version_id))
    )
