"""Batch and streaming readers for input tables, using their declared schemas."""

import re

from pyspark.sql import DataFrame, SparkSession

from wattledger.schemas import TABLE_SCHEMAS
from wattledger.sources import folders
from wattledger.sources.commits import CommitFolder
from wattledger.sources.filesystem import Location
from wattledger.sources.store import OUTPUT_TABLES, open_table

_BUCKET_READERS = {
    "raw_documents": folders.read_landed_files,
    "stored_files": folders.read_stored_files,
    "invoices": folders.read_records,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``path`` using the schema of the table ``name``.

    The path may be a Parquet file or folder, a job's output table or, for documents and records, the root of a bucket
    containing the individual files.
    """
    if name in OUTPUT_TABLES and CommitFolder(spark, path).live():
        return open_table(spark, path, name).read()
    if name in _BUCKET_READERS and folders.is_bucket(spark, path):
        return _BUCKET_READERS[name](spark, path)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name), name)


def stream_table(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` using the schema of the table ``name``."""
    if Location(spark, path).is_file():
        # The file stream source requires a folder or a glob, so wrap a single file in a glob that matches only it.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    ).parquet(path)
