"""Approximate and exact medians that scale to groups of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, as_column, all_not_null
from wattledger.operators.ordering import with_position

_TIE_SALTS = 4096


def binned_median(value_col: ColumnOrName, bin_width: float) -> Column:
    """Return a median aggregate accurate to half a bin width, for values with a limited range such as logarithms.

    Aggregation state is one count per bin, regardless of group size. Unlike a sketch, it is independent of row order.
    """
    return F.median(F.rint(as_column(value_col) / bin_width) + 0.0) * bin_width


def exact_medians(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the ``count`` and ``median`` of each key's non-null values, averaging the middle two for even counts.

    Spark's built-in ``median`` holds all of a group's values in one task's memory. This uses a distributed sort instead
    and selects the values at the middle positions of each key.
    """
    # Salt with a hash of the whole row so the sort can spread even a single repeated value across tasks.
    salted = df.filter(all_not_null(value_col)).select(
        key, value_col, F.pmod(F.hash(*df.columns), _TIE_SALTS).alias("salt")
    )
    ranked = with_position(salted, [key, value_col, "salt"], "position")
    key_stats = ranked.groupBy(key).agg(
        F.count("*").alias("count"),
        (F.min("position") + F.max("position")).alias("ends"),
    )
    midpoints = F.array(F.shiftright("ends", 1), F.shiftright(F.col("ends") + 1, 1))
    median_positions = key_stats.select(
        key, "count", F.explode(midpoints).alias("position")
    )
    return (
        median_positions.join(ranked.drop(key), "position")
        .groupBy(key, "count")
        .agg(F.avg(value_col).alias("median"))
    )
