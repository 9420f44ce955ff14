"""Order-dependent operators that avoid processing a whole table or hot key in a single task."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, as_column
from wattledger.scratch import materialize

SLICE_ID_COLUMN = "_slice"
ROW_ID_COLUMN = "_serial"


def latest_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` values. Nulls rank lowest.

    Spark plans this pattern as a window group limit that also runs before the shuffle, so a hot key shuffles one row
    per input partition. Unlike ``max_by`` over a struct, it lets unused columns be pruned from the scan.
    """
    latest_first = Window.partitionBy(*keys).orderBy(
        *[F.desc_nulls_last(column) for column in order_by]
    )
    return (
        df.withColumn("_rank", F.row_number().over(latest_first))
        .filter("_rank = 1")
        .drop("_rank")
    )


def latest_struct(
    columns: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> Column:
    """Aggregate to a struct of ``columns`` from the group's row with the greatest ``order_by`` values."""
    return F.max_by(F.struct(*columns), F.struct(*order_by))


def sort_into_slices(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort rows into evenly sized range partitions (slices); a hot key can span several of them.

    Adds a slice id and a row id that is consecutive within each slice. There is at most one slice per shuffle
    partition, so a table with one row per slice is always small. Range boundaries are sampled, so the result is
    materialized to keep them consistent across readers and task retries.
    """
    return with_slice_ids(df.orderBy(*order_by))


def with_slice_ids(sorted_df: DataFrame) -> DataFrame:
    """Like :func:`sort_into_slices`, for rows that are already sorted within and across partitions."""
    id_cols = {
        SLICE_ID_COLUMN: F.spark_partition_id(),
        ROW_ID_COLUMN: F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_cols), "sorted")


def with_position(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    total: str | None = None,
) -> DataFrame:
    """Add a global 1-based row number as ``output_col``, and the row count as column ``total`` if given."""
    return number_sliced_rows(sort_into_slices(df, order_by), output_col, total)


def number_sliced_rows(
    sliced: DataFrame, output_col: str, total: str | None = None
) -> DataFrame:
    """Replace the slice and row ids with a global 1-based row number, plus the row count if ``total`` is given."""
    slice_window = Window.orderBy(SLICE_ID_COLUMN)
    unbounded_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_offsets = (
        sliced.groupBy(SLICE_ID_COLUMN)
        .agg(F.count("*").alias("rows"), F.max(ROW_ID_COLUMN).alias("last"))
        .select(
            SLICE_ID_COLUMN,
            (F.sum("rows").over(slice_window) - F.col("last")).alias("_shift"),
            F.sum("rows").over(unbounded_window).alias("_total"),
        )
    )
    new_cols = [(F.col(ROW_ID_COLUMN) + F.col("_shift")).alias(output_col)] + (
        [F.col("_total").alias(total)] if total else []
    )
    return sliced.join(F.broadcast(slice_offsets), SLICE_ID_COLUMN).select(
        *sliced.drop(SLICE_ID_COLUMN, ROW_ID_COLUMN).columns, *new_cols
    )


def iter_ordered_batches(
    df: DataFrame, order_by: Sequence[ColumnOrName], batch_size: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield ordered batches of up to ``batch_size`` rows with their row counts. Each batch reads only its own range."""
    sliced = sort_into_slices(df, order_by)
    numbered = number_sliced_rows(
        sliced.select(SLICE_ID_COLUMN, ROW_ID_COLUMN, F.col(ROW_ID_COLUMN).alias("at")),
        "position",
    )
    batch_bounds = numbered.groupBy(F.expr(f"(position - 1) DIV {batch_size}")).agg(
        F.min("at"), F.max("at"), F.count("*")
    )
    for _, first_id, last_id, count in sorted(batch_bounds.collect()):
        yield sliced.filter(F.col(ROW_ID_COLUMN).between(first_id, last_id)).drop(
            SLICE_ID_COLUMN, ROW_ID_COLUMN
        ), count


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[ColumnOrName], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the running total of ``value_col`` sorted by ``order_by``, excluding the current row."""
    sliced = sort_into_slices(df, order_by)
    slice_offsets = (
        sliced.groupBy(SLICE_ID_COLUMN)
        .agg(F.sum(value_col).alias("own"))
        .select(
            SLICE_ID_COLUMN,
            (F.sum("own").over(Window.orderBy(SLICE_ID_COLUMN)) - F.col("own")).alias(
                "_before"
            ),
        )
    )
    running_window = (
        Window.partitionBy(SLICE_ID_COLUMN)
        .orderBy(ROW_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = (
        F.col("_before") + F.sum(value_col).over(running_window) - F.col(value_col)
    )
    return sliced.join(F.broadcast(slice_offsets), SLICE_ID_COLUMN).select(
        *df.columns, prefix_sum.alias(output_col)
    )


def with_lag_lead(
    df: DataFrame, key: str, order_by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add the row number per key as ``place``, and the lag and lead of ``value_cols`` as ``previous`` and ``following``.

    The key must not be null. The window functions run within each sorted slice, and their results are then corrected
    at slice boundaries using a summary with one row per slice.
    """
    sliced = sort_into_slices(df, [key, *order_by])
    values = F.struct(*value_cols)
    keyed_values = F.struct(F.col(key).alias("key"), values.alias("values"))
    last_key_start = F.max_by(ROW_ID_COLUMN, F.struct(key, -F.col(ROW_ID_COLUMN)))
    slice_summaries = sliced.groupBy(SLICE_ID_COLUMN).agg(
        F.min_by(keyed_values, ROW_ID_COLUMN).alias("head"),
        F.max_by(keyed_values, ROW_ID_COLUMN).alias("tail"),
        (F.max(ROW_ID_COLUMN) - last_key_start + 1).alias("tail_rows"),
    )
    slice_window = Window.orderBy(SLICE_ID_COLUMN)
    boundaries = slice_summaries.withColumn(
        "tail_rows", F.sum("tail_rows").over(slice_window.partitionBy("tail.key"))
    ).select(
        SLICE_ID_COLUMN,
        F.lag("tail").over(slice_window).alias("_before"),
        F.lag("tail_rows").over(slice_window).alias("_rows_before"),
        F.lead("head").over(slice_window).alias("_after"),
    )

    key_window = Window.partitionBy(SLICE_ID_COLUMN, key).orderBy(ROW_ID_COLUMN)
    key_in_prev_slice = F.col("_before.key") == as_column(key)
    key_in_next_slice = F.col("_after.key") == as_column(key)
    windowed = sliced.withColumns(
        {
            "place": F.row_number().over(key_window),
            "previous": F.lag(values).over(key_window),
            "following": F.lead(values).over(key_window),
        }
    )
    return windowed.join(F.broadcast(boundaries), SLICE_ID_COLUMN).select(
        *df.columns,
        (
            F.col("place")
            + F.when(key_in_prev_slice, F.col("_rows_before")).otherwise(0)
        ).alias("place"),
        F.coalesce(
            "previous", F.when(key_in_prev_slice, F.col("_before.values"))
        ).alias("previous"),
        F.coalesce(
            "following", F.when(key_in_next_slice, F.col("_after.values"))
        ).alias("following"),
    )
