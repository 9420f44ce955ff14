"""Substring deduplication by content-defined chunking with a gear rolling hash.

Chunk boundaries are placed at the minimum rolling hash in each window of ``CHUNK_WORDS`` word ends. Boundaries thus
depend only on local content: an insertion affects only the surrounding chunks, and unlike with a bit mask, every 48-word
passage is guaranteed to contain a complete chunk that is identical in all its occurrences. Chunks are deduplicated by
digest. Each run of duplicate chunks is then extended word by word until it stops matching the earlier occurrence.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    flatten_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from wattledger.llm.blocks import (
    Block,
    least,
    map_blocks,
    plan_shuffle_fanout,
    aggregate_totals,
    build_term_blocks,
)
from wattledger.llm.inputs import deduplicate_by_id, configure_session
from wattledger.llm.words import (
    WordSpans,
    chunk_batches,
    is_blank,
    chunk_slices,
    split_words,
)
from wattledger.scratch import materialize, workspace

MIN_PASSAGE_WORDS = 50
CHUNK_WORDS = 16

_GEAR_WINDOW_BYTES = 32
GEAR_TABLE = (mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64) >> 32).astype(
    np.uint32
)

# Maximum number of words a passage can extend past its outermost complete chunk: the hash window plus one chunk.
_CONTEXT_WORDS = _GEAR_WINDOW_BYTES // 2 + CHUNK_WORDS

# Words are compared by fingerprint (a short hash). Fingerprints are paged so a long text is not copied per duplicate.
_FINGERPRINT_DTYPE = np.dtype("<u4")
_PAGE_WORDS = 1024

_EDGE_SCHEMA = (
    "doc_id bigint, at bigint, opens boolean, origin_id bigint, origin_at bigint"
)
_CUT_SCHEMA = (
    "text string, words bigint, spans array<struct<start: bigint, stop: bigint>>"
)
_CUT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "words": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    }
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_PASSAGE_WORDS
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur earlier in the same ``text`` or in one with a lower id.

    The first occurrence is always kept, and whitespace differences between words are ignored. Adjacent duplicates count
    as one passage even if they come from different sources.

    Adds ``removed_words`` and ``removed_spans`` (zero-based code point offsets into the original text), replacing any
    columns with those names; all other columns pass through. Null and empty texts are unchanged. Rows with a null
    ``doc_id`` are dropped, and for duplicate ids only the row with the greatest text is kept.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    with workspace(configure_session(docs.sparkSession), "chunks") as store:
        blocks = store(
            build_term_blocks(
                texts, _chunk_batch, "struct<doc_id: bigint, sizes: array<tinyint>>"
            )
        )
        first_occurrences = store(
            aggregate_totals(
                blocks,
                [],
                _request_first_occurrences,
                plan_shuffle_fanout(blocks),
                least,
            )
        )
        edges = store(
            map_blocks(blocks, [first_occurrences], _find_run_edges, _EDGE_SCHEMA)
        )
        duplicate_runs = materialize(_with_contexts(edges, texts), "repeats")

    @F.arrow_udf(_CUT_SCHEMA)
    def deduplicate_udf(texts: pa.Array, edge_lists: pa.Array) -> pa.Array:
        parts = (
            _deduplicate_texts(texts[part], edge_lists[part], min_words)
            for part in chunk_slices(texts)
        )
        return pa.concat_arrays([pa.array(part, _CUT_TYPE) for part in parts])

    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        duplicate_runs, "doc_id", "left"
    )
    deduplicated = deduplicate_udf.asNondeterministic()(
        F.when(F.isnotnull("edges"), F.col("row.text")), "edges"
    )
    result_columns = {
        "text": F.coalesce("cut.text", "row.text"),
        "removed_words": F.coalesce("cut.words", F.lit(0)),
        "removed_spans": F.coalesce("cut.spans", F.array()),
    }
    columns = {name.lower(): F.col("row")[name].alias(name) for name in docs.columns}
    columns |= {name: value.alias(name) for name, value in result_columns.items()}
    return rows.select("row", deduplicated.alias("cut")).select(*columns.values())


def gear_hashes(words: WordSpans) -> np.ndarray:
    """Return ``hash = (hash << 1) + GEAR_TABLE[byte]`` after each word, treating each as followed by a single space.

    A byte is shifted out after 32 steps, so the hash is a sliding-window sum, computed here in five doubling steps.
    """
    word_offsets = lengths_to_offsets(words.ends - words.starts + 1)
    is_word_byte = np.ones(word_offsets[-1], bool)
    is_word_byte[word_offsets[1:] - 1] = False
    normalized = np.full(word_offsets[-1], 0x20, np.uint8)
    normalized[is_word_byte] = words.data[~is_blank(words.data)]

    rolling = GEAR_TABLE[normalized]
    for shift in (1, 2, 4, 8, 16):
        rolling[shift:] += rolling[:-shift] << shift
    hashes = rolling[word_offsets[1:] - 1]

    # The hash resets at the start of each text, so subtract the carry-over from the previous text.
    text_starts = np.repeat(
        word_offsets[lengths_to_offsets(words.counts)[:-1]], words.counts
    )
    affected = np.flatnonzero(
        (word_offsets[1:] - text_starts < _GEAR_WINDOW_BYTES) & (text_starts > 0)
    )
    hashes[affected] -= rolling[text_starts[affected] - 1] << (
        word_offsets[affected + 1] - text_starts[affected]
    ).astype(np.uint32)
    return hashes


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk count of each text, the size of each chunk in words, and the chunk digests."""
    words = split_words(texts)
    gear = gear_hashes(words).astype(np.uint64)
    text_indices = lengths_to_segment_ids(words.counts)
    text_offsets = lengths_to_offsets(words.counts)
    window_min = gear << 32 | np.arange(len(gear), dtype=np.uint64)
    for step in range(CHUNK_WORDS.bit_length() - 1):
        window_min = np.minimum(window_min[: -(1 << step)], window_min[1 << step :])
    in_one_text = text_indices[: len(window_min)] == text_indices[CHUNK_WORDS - 1 :]
    is_boundary = np.zeros(len(gear) + 1, bool)
    is_boundary[(window_min[in_one_text] & 0xFFFFFFFF) + 1] = is_boundary[
        text_offsets
    ] = True

    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    sizes = np.diff(boundaries)
    digests = np.add.reduceat(
        mix64(
            words.hashes() + concat_ranges(1, sizes).view(np.uint64) * GOLDEN_RATIO_64
        ),
        starts,
    )
    # Include the hash at the start boundary, otherwise a chunk of one common word would match by chance.
    digests += mix64(gear[starts - 1] * (starts > text_offsets[text_indices[starts]]))
    return np.diff(np.searchsorted(starts, text_offsets)), sizes, digests


def _chunk_batch(
    batch: pa.RecordBatch,
) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
    parts = [chunk_texts(batch["text"][part]) for part in chunk_slices(batch["text"])]
    counts, sizes, digests = map(np.concatenate, zip(*parts))
    columns = [
        batch["doc_id"],
        to_list_array(lengths_to_offsets(counts), sizes.astype(np.int8)),
    ]
    return pa.StructArray.from_arrays(columns, ["doc_id", "sizes"]), counts, digests


def _compute_chunk_spans(block: Block) -> np.ndarray:
    """Return a three-row array with each chunk's document id and its start and stop word positions."""
    sizes = flatten_list_array(block.documents.field("sizes"))[1]
    text_indices = lengths_to_segment_ids(block.lengths)
    offsets = lengths_to_offsets(sizes)
    starts = offsets[:-1] - offsets[lengths_to_offsets(block.lengths)[text_indices]]
    return np.stack(
        [
            block.documents.field("doc_id").to_numpy()[text_indices],
            starts,
            starts + sizes,
        ]
    )


def _request_first_occurrences(block: Block) -> tuple[np.ndarray, list[np.ndarray]]:
    """Emit each digest's first occurrence in the block, to be aggregated into its first occurrence in the corpus."""
    order = np.argsort(block.vocabulary)
    return block.vocabulary[order], [
        row[order] for row in least(block.terms, _compute_chunk_spans(block)[:2])
    ]


def _find_run_edges(block: Block, answer: np.ndarray | None) -> pa.Table:
    """Return both ends of each run of duplicate chunks, as word position ``at`` and its match in the origin document."""
    answer = np.zeros((3, 0), np.int64) if answer is None else answer
    doc_ids, starts, stops = _compute_chunk_spans(block)
    _, origin_ids, origin_starts = answer[
        :, np.argsort(np.argsort(block.vocabulary))[block.terms]
    ]
    is_duplicate = (origin_ids != doc_ids) | (origin_starts != starts)
    continues_run = is_duplicate & np.roll(is_duplicate, 1) & (starts > 0)
    first_chunks = np.flatnonzero(is_duplicate & ~continues_run)
    last_chunks = np.flatnonzero(is_duplicate & ~np.roll(continues_run, -1))
    edge_chunks = np.append(first_chunks, last_chunks)
    positions = np.append(starts[first_chunks], stops[last_chunks])
    columns = [
        doc_ids[edge_chunks],
        positions,
        positions == starts[edge_chunks],
        origin_ids[edge_chunks],
        origin_starts[edge_chunks] + positions - starts[edge_chunks],
    ]
    return pa.table(columns, ["doc_id", "at", "opens", "origin_id", "origin_at"])


def _with_contexts(edges: DataFrame, texts: DataFrame) -> DataFrame:
    """Collect each document's sorted ``edges``, with fingerprints of the words just outside the run in the origin."""
    pages = texts.mapInArrow(
        _build_fingerprint_pages,
        "origin_id bigint, page bigint, marks_from bigint, marks binary",
    )
    edges_with_pages = edges.withColumn(
        "page", F.expr(f"origin_at DIV {_PAGE_WORDS}")
    ).join(pages, ["origin_id", "page"])
    start = F.when(
        F.col("opens"), F.greatest(F.col("origin_at") - _CONTEXT_WORDS, F.lit(0))
    ).otherwise(F.col("origin_at"))
    length = F.when(F.col("opens"), F.col("origin_at") - start).otherwise(
        _CONTEXT_WORDS
    )
    page_offset = (start - F.col("marks_from")).cast("int")
    context = F.substr(
        "marks",
        page_offset * _FINGERPRINT_DTYPE.itemsize + 1,
        length.cast("int") * _FINGERPRINT_DTYPE.itemsize,
    ).alias("context")
    return edges_with_pages.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("at", context))).alias("edges")
    )


def _build_fingerprint_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each text's word fingerprints into pages, extended by up to ``_CONTEXT_WORDS`` words on each side."""
    for batch in chunk_batches(batches):
        words = split_words(batch["text"])
        page_counts = words.counts // _PAGE_WORDS + 1
        text_indices = lengths_to_segment_ids(page_counts)
        pages = concat_ranges(0, page_counts)
        starts = np.maximum(pages * _PAGE_WORDS - _CONTEXT_WORDS, 0)
        sizes = (
            np.minimum(
                (pages + 1) * _PAGE_WORDS + _CONTEXT_WORDS, words.counts[text_indices]
            )
            - starts
        )
        fingerprints = words.hashes().astype(_FINGERPRINT_DTYPE)[
            concat_ranges(
                lengths_to_offsets(words.counts)[text_indices] + starts, sizes
            )
        ]
        columns = [
            batch["doc_id"].take(text_indices),
            pages,
            starts,
            to_binary_array(lengths_to_offsets(sizes), fingerprints),
        ]
        yield pa.record_batch(columns, ["origin_id", "page", "marks_from", "marks"])


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    return int(np.append(left[:size] != right[:size], True).argmax())


def _find_repeated_passages(
    fingerprints: np.ndarray, edges: list[dict], min_words: int
) -> list[list[int]]:
    """Extend each run while its contexts match, merge overlapping or adjacent spans, and filter by ``min_words``."""
    spans = []
    for start_edge, stop_edge in zip(edges[::2], edges[1::2]):
        before, after = (
            np.frombuffer(edge["context"], _FINGERPRINT_DTYPE)
            for edge in (start_edge, stop_edge)
        )
        start, stop = start_edge["at"], stop_edge["at"]
        spans.append(
            (
                start - _common_prefix_length(fingerprints[:start][::-1], before[::-1]),
                stop + _common_prefix_length(fingerprints[stop:], after),
            )
        )
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return [span for span in merged if span[1] - span[0] >= min_words]


def _deduplicate_texts(
    texts: pa.Array, edge_lists: pa.Array, min_words: int
) -> Iterator[dict | None]:
    words = split_words(texts)
    fingerprints = words.hashes().astype(_FINGERPRINT_DTYPE)
    offsets = lengths_to_offsets(words.counts)
    text_start = 0
    for i, (text, edges) in enumerate(
        zip(texts.cast(pa.binary()).to_pylist(), edge_lists.to_pylist())
    ):
        word_slice = slice(offsets[i], offsets[i + 1])
        passages = _find_repeated_passages(
            fingerprints[word_slice], edges or [], min_words
        )
        yield (
            _remove_passages(
                text,
                np.append(words.starts[word_slice] - text_start, len(text)),
                passages,
            )
            if passages
            else None
        )
        text_start += len(text or b"")


def _remove_passages(
    text: bytes, word_starts: np.ndarray, passages: list[list[int]]
) -> dict:
    """Remove each passage and its trailing whitespace."""
    bounds = [0, *word_starts[np.ravel(passages)].tolist(), len(text)]
    parts = [
        text[start:stop].decode(errors="replace")
        for start, stop in zip(bounds, bounds[1:])
    ]
    spans = np.cumsum([len(part) for part in parts[:-1]]).reshape(-1, 2).tolist()
    return {
        "text": "".join(parts[::2]),
        "words": sum(stop - start for start, stop in passages),
        "spans": [{"start": start, "stop": stop} for start, stop in spans],
    }
