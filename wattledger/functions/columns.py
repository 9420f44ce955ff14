"""Helpers for composing column expressions."""

import functools
import operator
from collections.abc import Callable, Iterable, Mapping
from typing import TypeVar

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str
Built = TypeVar("Built")


def built_once(build: Callable[[], Built]) -> Callable[[], Built]:
    """Cache the column expressions built by the decorated function for the lifetime of the SparkContext.

    Each column operation is a JVM call, and a stream would otherwise repeat hundreds of them for every micro-batch.
    """
    cached_build = functools.lru_cache(maxsize=1)(lambda _context: build())
    return functools.wraps(build)(
        lambda: cached_build(SparkSession.active().sparkContext)
    )


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return functools.reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return functools.reduce(operator.or_, conditions)


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return whether all of the columns are non-null."""
    return all_of(F.isnotnull(column) for column in columns)


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def map_lookup(key: ColumnOrName, mapping: Mapping[str, Column | str]) -> Column:
    """Look up ``key`` in a small static mapping, returning null if it is missing."""
    return F.try_element_at(
        F.create_map(*[F.lit(part) for entry in mapping.items() for part in entry]), key
    )


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the non-empty labels whose condition is true, in input order. The array is never null."""
    # Avoid array_compact: it has no codegen support, so Spark would interpret every condition as well.
    return F.array_remove(
        F.array(
            *[F.when(cond, label).otherwise("") for label, cond in conditions.items()]
        ),
        "",
    )


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a single-row generator to block predicate pushdown. Use as a top-level output column.

    Spark pushes a filter below a projection by inlining the projected expressions, which repeats expensive
    parsing for each reference. It never pushes a filter below a generator whose output the filter references.
    """
    return F.explode(F.array(value))
