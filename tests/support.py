"""Helpers for building test inputs from plain rows and comparing actual and expected results."""

import functools
import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wattledger.schemas import TABLE_SCHEMAS
from wattledger.sources.commits import CommitFolder

# Sentinel for a measured duration in an expected row; matches any non-negative integer.
MEASURED = object()

_DUCKDB_TYPES = {
    "timestamp_ntz": "timestamp",
    "array<string>": "string[]",
    "array<struct<": "struct(",
    ">>": ")[]",
    ":": "",
}


def create_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    """Create an Arrow table from rows and a Spark schema, filling missing columns with null."""
    for spark_type, duckdb_type in _DUCKDB_TYPES.items():
        schema = schema.replace(spark_type, duckdb_type)
    return pa.Table.from_pylist(
        rows, pa.table(duckdb.sql(f"SELECT unnest(NULL::struct({schema}))")).schema
    )


def create_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_table(path: Path, name: str, rows: list[dict]) -> str:
    """Write rows to a single Parquet file using the schema of the input table ``name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, TABLE_SCHEMAS[name]), path)
    return str(path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each input table to a Parquet file in ``data_dir``."""
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


@functools.cache
def table_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table's rows without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the input tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(query)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as plain dictionaries."""
    return [row.asDict(recursive=True) for row in df.collect()]


def _sort_key(value) -> str:
    if isinstance(value, dict):
        keys_floats_last = sorted(
            value, key=lambda name: (isinstance(value[name], float), name)
        )
        return repr([_sort_key(value[name]) for name in keys_floats_last])
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _values_match(actual, expected) -> bool:
    if expected is MEASURED:
        return type(actual) is int and actual >= 0
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _values_match(actual[name], expected[name]) for name in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, including duplicates, comparing floats with a small tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    duration_mask = {
        name: None
        for row in expected[:1]
        for name, value in row.items()
        if value is MEASURED
    }
    sort_rows = functools.partial(
        sorted, key=lambda row: _sort_key(row | duration_mask)
    )
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert _values_match(
            actual_row, expected_row
        ), f"got      {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def crash_after_writes(n_writes: int):
    """Return a context manager that fails a job or stream immediately after ``n_writes`` output table commits."""
    original_commit = CommitFolder.commit
    commit_results = []

    def commit_and_crash(*args):
        commit_results.append(original_commit(*args))
        if len(commit_results) == n_writes:
            raise OSError("simulated crash")
        return commit_results[-1]

    return mock.patch.object(CommitFolder, "commit", commit_and_crash)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()
