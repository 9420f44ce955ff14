"""Word-by-word tokenization with a cache, so that a worker encodes each common word only once."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from wattledger.llm.arrays import to_list_array, lengths_to_offsets
from wattledger.llm.words import is_blank, text_bytes

MAX_CACHE_BYTES = 48 * 2**20

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_SEGMENTS_PER_CALL = 256


def read_tokenizer(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file from any folder accessible to the Spark session.

    ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable. Executors receive the content, not the path.
    """
    location = f"{folder or os.environ['TOKENIZER_DIR']}/{name}"
    path = spark._jvm.org.apache.hadoop.fs.Path(
        location if ":/" in location else f"file://{os.path.abspath(location)}"
    )
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words with their leading whitespace. Return the segments and each text's offset into them.

    A period or comma after a lowercase ASCII letter also starts a segment, so a word yields the same segment with or
    without it. No token spans these boundaries. Texts are never split after a character that could be non-ASCII
    whitespace, i.e. one with the UTF-8 lead byte C2, E1, E2 or E3.
    """
    data, text_offsets = text_bytes(texts)
    is_whitespace = is_blank(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punct + 1] = (data[before_punct] >= ord("a")) & (
        data[before_punct] <= ord("z")
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return segments, np.searchsorted(offsets, text_offsets)


class CachedSegmentEncoder:
    """Encodes batches of texts segment by segment, caching up to about ``max_bytes`` of results."""

    def __init__(
        self,
        encode_segments: Callable[[list[str]], list | pa.ListArray],
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._encode_segments = encode_segments
        self._max_bytes = max_bytes
        self._segments = pa.array([], pa.binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. A null text yields an empty list."""
        segments, text_offsets = split_segments(texts)
        dict_encoded = segments.dictionary_encode()
        unique_segment_tokens = self._recall(dict_encoded.dictionary.cast(pa.binary()))
        # Arrow would otherwise retain the memory of its hash tables and old cache arrays, several times the cache size.
        pa.default_memory_pool().release_unused()
        token_ids = unique_segment_tokens.take(dict_encoded.indices)
        return to_list_array(
            lengths_to_offsets(token_ids.value_lengths().to_numpy())[text_offsets],
            token_ids.flatten(),
        )

    def _recall(self, segments: pa.Array) -> pa.ListArray:
        if self._segments.nbytes + self._ids.nbytes > self._max_bytes:
            # Evict the newest entries, since common words tend to be cached early.
            n_retained = len(self._segments) * 3 // 4
            self._segments, self._ids = (
                self._segments[:n_retained],
                self._ids[:n_retained],
            )
        matches = pc.index_in(self._segments, segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._segments) + np.arange(len(misses))
        id_arrays = [self._ids]
        for start in range(0, len(misses), _SEGMENTS_PER_CALL):
            batch = misses.slice(start, _SEGMENTS_PER_CALL).to_numpy(
                zero_copy_only=False
            )
            encoded = self._encode_segments(
                [segment.decode(errors="replace") for segment in batch]
            )
            id_arrays.append(
                encoded
                if isinstance(encoded, pa.Array)
                else pa.array(encoded, _TOKEN_IDS_TYPE)
            )
        self._segments, self._ids = pa.concat_arrays(
            [self._segments, misses]
        ), pa.concat_arrays(id_arrays)
        return self._ids.take(cache_indices)
