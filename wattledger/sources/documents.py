"""Read uploaded documents in two steps, so work can be planned on metadata and content fetched in batches.

``path`` is either a ``raw_documents`` table or a bucket root.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.operators.intake import FILE_KEYS, with_notified_version
from wattledger.scratch import materialize
from wattledger.sources import folders
from wattledger.sources.tables import read_table


def replace_content_with_file_path(documents_df: DataFrame) -> DataFrame:
    """Replace each document's text with the path of its source ``file``, in a batch or streaming DataFrame."""
    return documents_df.withColumn("file", F.col("_metadata.file_path")).drop(
        "page_text"
    )


def list_documents(spark: SparkSession, path: str) -> DataFrame:
    """List metadata for all documents, in the schema returned by :func:`replace_content_with_file_path`."""
    if folders.is_bucket(spark, path):
        return folders.list_landed_files(spark, path).withColumn(
            "file", F.col("object_key")
        )
    return replace_content_with_file_path(read_table(spark, path, "raw_documents"))


def lookup_announced_documents(arrivals_df: DataFrame, path: str) -> DataFrame:
    """Add ``document_id``, ``size_bytes`` and ``file`` to each file arrival, or nulls if the file doesn't exist.

    For a bucket, only the current versions of these files are looked up. A table also holds the versions that the
    notifications originally referred to, but has no key index, so its metadata columns are scanned.
    """
    spark = arrivals_df.sparkSession
    lookup_columns = ["document_id", "size_bytes", "file"]
    if folders.is_bucket(spark, path):
        files_df = folders.lookup_landed_files(arrivals_df, path).withColumn(
            "file", F.col("object_key")
        )
        return arrivals_df.join(
            files_df.select(*FILE_KEYS, *lookup_columns), list(FILE_KEYS), "left"
        )
    keys_df = arrivals_df.select(*FILE_KEYS).distinct().hint("rebalance")
    versions_df = materialize(
        list_documents(spark, path).join(keys_df, list(FILE_KEYS), "left_semi"),
        "versions",
    )
    return with_notified_version(arrivals_df, versions_df).join(
        versions_df.select(lookup_columns), "document_id", "left"
    )


def fetch_contents(batch_df: DataFrame, path: str, num_partitions: int) -> DataFrame:
    """Repartition a batch of listed documents and add their ``content``, which is null for rows without a ``file``.

    For a table, only the few files containing the batch are read. For a bucket, files are read after repartitioning,
    so their content is never shuffled.
    """
    spark = batch_df.sparkSession
    has_file = F.isnotnull("file")
    if folders.is_bucket(spark, path):
        fetched_df = folders.with_content(
            batch_df.filter(has_file).repartition(num_partitions, *batch_df.columns),
            path,
        )
    else:
        file_paths, *id_range = batch_df.agg(
            F.collect_set("file"), F.min("document_id"), F.max("document_id")
        ).first()
        texts_df = read_table(spark, path, "raw_documents").filter(
            F.col("_metadata.file_path").isin(file_paths)
        )
        texts_df = texts_df.filter(F.col("document_id").between(*id_range)).selectExpr(
            "document_id", "page_text AS content"
        )
        fetched_df = texts_df.join(batch_df, "document_id").repartition(
            num_partitions, *batch_df.columns
        )
    return fetched_df.unionByName(batch_df.filter(~has_file), allowMissingColumns=True)
