"""Input loading and preprocessing shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattledger.session import configure
from wattledger.sources.tables import table_path

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure the session, defaulting Arrow batches to 8 MB: vectorised code needs about 20x its input in memory."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")
    return configure(spark)


def deduplicate_by_id(df: DataFrame, id_column: str, order_column: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``order_column`` for each id.

    The duplicate check shuffles only the ids, so a table with unique ids avoids a full shuffle.
    """
    non_null = df.filter(F.isnotnull(id_column))
    if non_null.groupBy(id_column).count().filter("count > 1").isEmpty():
        return non_null
    window = Window.partitionBy(f"row.{id_column}").orderBy(
        F.desc(f"row.{order_column}"), F.to_json("row")
    )
    ranked = non_null.select(F.struct("*").alias("row")).withColumn(
        "rank", F.row_number().over(window)
    )
    return ranked.filter("rank = 1").select("row.*")


def assign_fold(num_folds: int) -> Column:
    """Return a document's zero-based fold. It depends only on ``doc_id``, so it is reproducible across runs and tools."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
