"""Distributed summation of per-partition arrays, such as model updates, without collecting them on one node.

Arrays are sliced along the last (feature) axis, compressed and shuffled. Each slice is summed by a separate task.
"""

import io
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wattledger.scratch import freeing_shuffles

_FEATURES_PER_SLICE = 2**14
_SCHEMA = "number int, shard int, content binary"
_ARROW_SCHEMA = pa.schema(
    {"number": pa.int32(), "shard": pa.int32(), "content": pa.binary()}
)


def serialize_slices(array: np.ndarray) -> list[bytes]:
    """Split an array along its last axis, then serialize and compress each slice."""
    slices = []
    for start in range(0, array.shape[-1], _FEATURES_PER_SLICE):
        np.save(
            buffer := io.BytesIO(),
            np.ascontiguousarray(array[..., start : start + _FEATURES_PER_SLICE]),
        )
        slices.append(zstandard.compress(buffer.getbuffer(), 1))
    return slices


def deserialize_slices(slices: Sequence[bytes]) -> np.ndarray:
    """Decompress consecutive slices and concatenate them into one array."""
    return np.concatenate(
        [np.load(io.BytesIO(zstandard.decompress(content))) for content in slices],
        axis=-1,
    )


def sum_slices(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    n_features: int,
    finalize_fn: Callable[[int, np.ndarray], np.ndarray] | None = None,
) -> list[bytes]:
    """Apply ``partition_fn`` to each partition, sum the arrays in a fixed order, and return the serialized slices.

    If ``finalize_fn`` is given, it is called with each slice's index and sum, and its result replaces that slice.
    Empty input yields no slices.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_index, content in enumerate(serialize_slices(partition_fn(batches))):
            yield pa.record_batch(
                [[slice_index], [TaskContext.get().partitionId()], [content]],
                schema=_ARROW_SCHEMA,
            )

    def reduce_slice(group: pa.Table) -> pa.Table:
        total = sum(
            deserialize_slices([content])
            for content in group.sort_by("shard")["content"].to_pylist()
        )
        result = (
            finalize_fn(group["number"][0].as_py(), total) if finalize_fn else total
        )
        return pa.table(
            [group["number"][:1], [None], serialize_slices(result)],
            schema=_ARROW_SCHEMA,
        )

    partials = df.mapInArrow(map_partition, _SCHEMA).repartitionById(
        math.ceil(n_features / _FEATURES_PER_SLICE), "number"
    )
    with freeing_shuffles(df.sparkSession):
        return [
            row.content
            for row in sorted(
                partials.groupBy("number").applyInArrow(reduce_slice, _SCHEMA).collect()
            )
        ]
