"""Vectorized word splitting and hashing over Arrow batches of texts, without allocating a string per word."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wattledger.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    batch_segments,
)

_CHUNK_BYTES = 2**20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Words stored as byte spans of ``data``, in text order. ``counts[i]`` is the number of words in text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def is_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Null text is treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Return slices of about 1 MB of whole texts. This bounds memory, as vectorized code needs about 30x its input."""
    return batch_segments(np.diff(text_bytes(texts)[1]), _CHUNK_BYTES)


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by applying :func:`chunk_slices` to its ``text`` column."""
    return (batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"]))


def split_words(
    texts: pa.Array, is_separator: Callable[[np.ndarray], np.ndarray] = is_blank
) -> WordSpans:
    """Split each text into words, defined as maximal runs of non-separator bytes."""
    data, text_offsets = text_bytes(texts)
    separator_mask = is_separator(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = separator_mask[1:] != separator_mask[:-1]
    is_boundary[text_offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(~separator_mask[run_offsets[:-1]])
    starts = run_offsets[word_runs]
    return WordSpans(
        data,
        starts,
        run_offsets[word_runs + 1],
        np.diff(np.searchsorted(starts, text_offsets)),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans can be any length and are read in eight-byte blocks."""
    blocks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )

    def hash_block(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        remaining = stop - start
        return mix64(
            (blocks[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_block(starts, ends)
    long_spans = np.flatnonzero(ends - starts > 8)
    n_tail_blocks = (ends[long_spans] - starts[long_spans] - 1) // 8
    tail_hashes = hash_block(
        np.repeat(starts[long_spans], n_tail_blocks)
        + 8 * concat_ranges(1, n_tail_blocks),
        np.repeat(ends[long_spans], n_tail_blocks),
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(n_tail_blocks)[:-1]
    )
    return hashes
