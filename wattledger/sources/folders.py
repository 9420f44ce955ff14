"""Read folders of uploaded documents and single-record JSON files as DataFrames, regardless of file name or size.

``root`` is the bucket root: the folder containing ``raw/invoices/`` and ``processed/invoices/``.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattledger.functions.keys import LANDING_PREFIX, RECORD_SUFFIX, STORE_PREFIX
from wattledger.schemas import RECORD_SCHEMA
from wattledger.scratch import materialize
from wattledger.sources.filesystem import Location
from wattledger.sources.objects import ENTRY_SCHEMA, Bucket

# Object keys must not contain empty path segments, "." or ".." segments (path traversal), or NUL characters.
_INVALID_KEY_PATTERN = r"(?:\A|/)\.{0,2}(?:/|\z)|\x00"


def is_bucket(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a bucket root rather than a Parquet table."""
    return any(
        Location(spark, f"{path}/{prefix}").exists()
        for prefix in (LANDING_PREFIX, STORE_PREFIX)
    )


def _repartition_by_object_key(df: DataFrame) -> DataFrame:
    # Set the partition count explicitly: keys are tiny relative to their I/O, so Spark must not size tasks by them.
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "object_key"
    )


def list_files(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Return a snapshot of ``object_key``, ``modified_at`` and ``size_bytes`` for all files under ``prefix``.

    Folders at the same depth are listed in parallel.
    """
    bucket = Bucket(Location(spark, root).address())
    listings = []
    folders_df = spark.range(1, numPartitions=1).select(
        F.lit(prefix).alias("object_key")
    )
    while True:
        listings.append(
            materialize(
                folders_df.mapInArrow(bucket.list_folders, ENTRY_SCHEMA), "listing"
            )
        )
        if listings[-1].filter("is_folder").isEmpty():
            return (
                reduce(DataFrame.union, listings)
                .filter("NOT is_folder")
                .drop("is_folder")
            )
        folders_df = _repartition_by_object_key(listings[-1].filter("is_folder"))


def with_content(files_df: DataFrame, root: str) -> DataFrame:
    """Add each file's bytes as ``content``, or null if it is missing. Requires ``object_key`` and ``size_bytes``."""
    bucket = Bucket(Location(files_df.sparkSession, root).address())
    return files_df.mapInArrow(
        bucket.read,
        StructType(list(files_df.schema.toNullable())).add("content", "binary"),
    )


def _decode_utf8(column_name: str) -> Column:
    return F.try_validate_utf8(F.col(column_name).cast("string"))


def _bucket_name(spark: SparkSession, root: str) -> str:
    return Location(spark, root).address().split("/")[-2]


def _to_documents(files_df: DataFrame, root: str) -> DataFrame:
    """Map each file version to a document whose ID is a hash of its bucket, key, modification time and size."""
    bucket_name = F.lit(_bucket_name(files_df.sparkSession, root))
    return files_df.select(
        F.xxhash64(bucket_name, "object_key", "modified_at", "size_bytes").alias(
            "document_id"
        ),
        bucket_name.alias("bucket_name"),
        "object_key",
        F.col("modified_at").alias("uploaded_at"),
        "size_bytes",
    )


def list_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """List the landing folder as ``raw_documents`` metadata, without reading file contents."""
    return _to_documents(list_files(spark, root, LANDING_PREFIX), root)


def lookup_landed_files(arrivals_df: DataFrame, root: str) -> DataFrame:
    """Look up files by ``object_key`` without listing the bucket. The schema matches :func:`list_landed_files`."""
    bucket = Bucket(Location(arrivals_df.sparkSession, root).address())
    keys_df = (
        arrivals_df.select("object_key")
        .filter(~F.col("object_key").rlike(_INVALID_KEY_PATTERN))
        .distinct()
    )
    entries_df = materialize(
        _repartition_by_object_key(keys_df).mapInArrow(bucket.describe, ENTRY_SCHEMA),
        "listing",
    )
    return _to_documents(entries_df.filter("NOT is_folder"), root)


def read_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the files from :func:`list_landed_files` as binary ``content`` and, if valid UTF-8, as ``page_text``."""
    return with_content(
        _repartition_by_object_key(list_landed_files(spark, root)), root
    ).withColumn("page_text", _decode_utf8("content"))


def read_stored_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the record files with the ``stored_files`` schema. ``body`` is null if it isn't valid UTF-8."""
    files_df = with_content(
        _repartition_by_object_key(list_files(spark, root, STORE_PREFIX)), root
    )
    return files_df.select(
        "object_key", "modified_at", _decode_utf8("content").alias("body")
    )


def read_records(spark: SparkSession, root: str) -> DataFrame:
    """Parse the record files with the ``invoices`` schema, failing on the first malformed line.

    Marker and checksum files, whose names start with a dot or an underscore and don't end in ``.json``, are skipped.
    """
    file_name = F.substring_index("object_key", "/", -1)
    files_df = list_files(spark, root, STORE_PREFIX).filter(
        file_name.endswith(RECORD_SUFFIX) | ~file_name.rlike("^[._]")
    )
    lines_df = with_content(_repartition_by_object_key(files_df), root).select(
        F.regexp_replace(file_name, r"\.json\z", "").alias("record_key"),
        F.explode(F.split(F.col("content").cast("string"), "[\r\n]+")).alias("line"),
    )
    record = F.from_json("line", RECORD_SCHEMA, {"mode": "FAILFAST"})
    return (
        lines_df.filter(F.trim("line") != "")
        .withColumn("record", record)
        .select("record_key", "record.*")
    )
