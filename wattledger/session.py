"""Spark session setup and the configuration the library depends on."""

from pyspark.sql import SparkSession

# Duplicate keys in a JSON object are valid and resolve to the last value, but Spark rejects them by default.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Applied only if not already set on the session.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # HotSpot does not JIT-compile methods above this size, so wider stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streams accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a running session. The operators that need them call this themselves."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    preferred = dict(PREFERRED_SETTINGS)
    if is_local(spark):
        preferred["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for name, value in preferred.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = (
        SparkSession.builder.appName("wattledger")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Recording a Python call site for every column expression makes wide plans several times slower to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # One micro-batch can overflow the default 100-entry codegen cache, forcing every class to be recompiled.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
