"""Scratch storage in the cluster's shared checkpoint directory, so intermediate results survive executor loss."""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wattledger.session import is_local

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_transient_store: ContextVar[Store | None] = ContextVar("transient_store", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``); only local sessions fall back to a temporary one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _temporary_folder()


@functools.cache
def _temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="wattledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory, grouped by application ID for easy cleanup."""
    return f"{shared_folder(spark)}/wattledger-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared directory and reload them to truncate lineage and freeze nondeterministic values."""
    materialize_fn = _transient_store.get()
    return (
        materialize_fn(rows)
        if materialize_fn
        else _write_and_reload(rows, scratch_folder(rows.sparkSession, purpose))
    )


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a job-scoped version of :func:`materialize` that writes to a new directory, which is deleted on exit."""
    workspace_dir = scratch_folder(spark, purpose)
    try:
        yield lambda rows: _write_and_reload(
            rows, f"{workspace_dir}/{uuid.uuid4().hex}"
        )
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(workspace_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def transient_scratch(spark: SparkSession, purpose: str) -> Iterator[None]:
    """Redirect :func:`materialize` to a :func:`workspace`; its results must not be used after the block exits."""
    with workspace(spark, purpose) as materialize_fn:
        token = _transient_store.set(materialize_fn)
        try:
            yield
        finally:
            _transient_store.reset(token)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files as soon as it finishes. Intended for queries that run only once."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    with freeing_shuffles(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` while writing multiple outputs. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
