"""Pack documents into training sequences that each contain every source in its target proportion.

Each source is a queue of tokens, scheduled by deficit round-robin (Shreedhar and Varghese, 1995). In every round a
source is credited with its share of one window, emits as many fixed-size token units as its credit covers, and carries
over the rest as its deficit. The output stream is split into windows, so only the last window can be partially filled.

Credit accrues at a constant rate, so a source's deficit at the start of any round is known in advance. The rounds can
therefore be split into batches (the ``stretch`` column) that run in parallel, with the same result as a sequential run.
"""

import os
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattledger.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
)
from wattledger.llm.inputs import deduplicate_by_id, configure_session
from wattledger.llm.segments import CachedSegmentEncoder
from wattledger.operators.joins import lookup_join
from wattledger.operators.ordering import with_exclusive_prefix_sum
from wattledger.scratch import materialize

WINDOW = 4096
END_ID = 2

# Token ids are stored as bytes of this dtype, so Spark can slice and shuffle them without decoding individual ids.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Credit uses fixed-point arithmetic, so that every task computes exactly the same deficits.
CREDIT_PER_TOKEN = 2**16

_PROBE_TEXT = "One word, e.g. this.\n\n  It's  not 1,000 (or so) \t words.\r\n"
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, sequence_id bigint, offset bigint"
)

SourceWeights = Mapping[str | None, float]


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    weights: SourceWeights | None = None,
    window: int = WINDOW,
    eos_id: int = END_ID,
) -> DataFrame:
    """Tokenize all documents and return the pieces of :func:`plan_pieces` with ``source``, ``doc_tokens`` and ``ids``.

    Every document ends with ``eos_id``, so a null or empty text is one token long. Null is treated as its own source.
    Rows with a null ``doc_id`` are dropped, duplicate ids keep only the row with the greatest text, and extra columns
    are ignored.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "source", "text"), "doc_id", "text")
    tokens = materialize(tokenize(docs, tokenizer_json, eos_id, window), "tokens")
    plan = plan_pieces(tokens.drop("pages"), weights, window)
    pieces_by_doc = plan.groupBy("doc_id").agg(
        F.collect_list(F.struct(*plan.columns[1:])).alias("cuts")
    )

    def with_token_ids(piece: Column) -> Column:
        page_index = (piece["start"] / window).cast("int")
        page_bytes = F.coalesce(
            F.concat(F.get("pages", page_index), F.get("pages", page_index + 1)),
            F.get("pages", page_index),
        )
        byte_start = piece["start"] % window * TOKEN_ID_DTYPE.itemsize + 1
        byte_length = piece["length"] * TOKEN_ID_DTYPE.itemsize
        return piece.withField(
            "ids", F.substr(page_bytes, byte_start.cast("int"), byte_length.cast("int"))
        )

    # Slice each document before exploding it into rows, so that its ids are not copied for each piece.
    return tokens.join(pieces_by_doc, "doc_id").select(
        "doc_id", "source", "doc_tokens", F.inline(F.transform("cuts", with_token_ids))
    )


def tokenize(
    docs: DataFrame, tokenizer_json: str, eos_id: int, page_tokens: int
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``doc_tokens`` and the token ids. No token may extend past the end of a word.

    The ids are split into ``pages`` of ``page_tokens``, so that slicing a long document doesn't copy all of it.
    """
    tokenizer_broadcast = configure_session(docs.sparkSession).sparkContext.broadcast(
        {"json": tokenizer_json}
    )

    @F.arrow_udf("doc_tokens bigint, pages array<binary>")
    def encode_to_pages(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values across tasks, so cache the encoder there.
        if "memo" not in (worker_state := tokenizer_broadcast.value):
            worker_state["memo"] = _build_cached_encoder(worker_state["json"])
        lengths, ids = flatten_list_array(worker_state["memo"].encode(texts))
        ids_with_eos = np.insert(
            ids.view(TOKEN_ID_DTYPE), lengths_to_offsets(lengths)[1:], eos_id
        )
        page_counts = lengths // page_tokens + 1
        starts = (
            np.repeat(lengths_to_offsets(lengths + 1)[:-1], page_counts)
            + concat_ranges(0, page_counts) * page_tokens
        )
        pages = to_list_array(
            lengths_to_offsets(page_counts),
            to_binary_array(np.append(starts, len(ids_with_eos)), ids_with_eos),
        )
        return pa.StructArray.from_arrays(
            [pa.array(lengths + 1, pa.int64()), pages], ["doc_tokens", "pages"]
        )

    tokens = docs.select(
        "doc_id", "source", encode_to_pages.asNondeterministic()("text").alias("tokens")
    )
    return tokens.select("doc_id", "source", "tokens.*")


def _build_cached_encoder(tokenizer_json: str) -> CachedSegmentEncoder:
    # Disable tokenizer parallelism because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    added_tokens = tokenizer.get_added_tokens_decoder().items()
    separators = [
        (token_id, token.content)
        for token_id, token in added_tokens
        if not (token.normalized or token.single_word or token.lstrip or token.rstrip)
    ]

    def encode_concatenated(texts: list[str]) -> list | pa.ListArray:
        # Spans between added tokens are encoded independently, and one long text is cheaper than many short ones.
        separator_id, separator = separators[0]
        ids = np.array(encode([separator.join([*texts, ""])])[0], np.int32)
        ends = np.flatnonzero(ids == separator_id)
        if len(ends) != len(texts):
            return encode(texts)
        return to_list_array(
            np.append(0, ends - np.arange(len(ends))), ids[ids != separator_id]
        )

    encoder = CachedSegmentEncoder(encode_concatenated if separators else encode)
    if encoder.encode(pa.array([_PROBE_TEXT])).to_pylist() != encode([_PROBE_TEXT]):
        raise ValueError(
            "The tokenizer gives other ids word by word than for a whole text."
        )
    return encoder


def plan_pieces(
    doc_lengths: DataFrame,
    weights: SourceWeights | None = None,
    window: int = WINDOW,
    unit_tokens: int = 8,
    stretch_turns: int = 128,
) -> DataFrame:
    """Split documents into pieces, each mapping ``length`` tokens from ``start`` to ``offset`` in ``sequence_id``.

    A source's target is its share of the total ``doc_tokens``, scaled by its entry in ``weights`` if it has one, so a
    weight of 2 consumes a source twice as fast. When a source is exhausted, its share is redistributed proportionally.
    Within a source, documents are shuffled by a hash of their id. The plan is independent of the input partitioning.
    """
    unit_cost = unit_tokens * CREDIT_PER_TOKEN
    queued = queue_documents(doc_lengths, weights or {}, window, unit_cost)

    # Any batch of rounds that serves a source takes at least ``stride`` of its tokens, so these probes miss no batch.
    stride = f"greatest(quantum * {stretch_turns} DIV {unit_cost}, 1) * {unit_tokens}"
    probes = f"array_append(sequence(ahead, ahead + doc_tokens - 1, {stride}), ahead + doc_tokens - 1)"
    batch_index = f"((token DIV {unit_tokens} + 1) * {unit_cost} - head_start - 1) DIV quantum DIV {stretch_turns}"
    emitted_template = f"(head_start + ({{}}) * {stretch_turns} * quantum) DIV {unit_cost} * {unit_tokens}"
    doc_spans = queued.selectExpr(
        "*",
        f"explode(array_distinct(transform({probes}, token -> {batch_index}))) AS stretch",
    )
    doc_spans = doc_spans.selectExpr(
        *("stretch", "queue", "ahead", "doc_id", "quantum"),
        f"(head_start + stretch * {stretch_turns} * quantum) % {unit_cost} AS deficit",
        f"greatest({emitted_template.format('stretch')} - ahead, 0) AS start",
        f"least({emitted_template.format('stretch + 1')} - ahead, doc_tokens) - start AS length",
    )
    batch_sizes = doc_spans.groupBy("stretch").agg(F.sum("length").alias("tokens"))
    positioned_spans = doc_spans.join(
        with_exclusive_prefix_sum(batch_sizes, ["stretch"], "tokens", "position").drop(
            "tokens"
        ),
        "stretch",
    )
    return positioned_spans.groupBy("stretch").applyInArrow(
        lambda table: _fill_windows(table, window, unit_tokens), _PIECE_SCHEMA
    )


def queue_documents(
    doc_lengths: DataFrame, weights: SourceWeights, window: int, unit_cost: int
) -> DataFrame:
    """Assign each document its ``queue``, its token offset in that queue (``ahead``), and the queue's credit.

    ``quantum`` is the credit per round. ``head_start`` is the initial credit, which staggers small sources so that they
    are not all scheduled in the same round.
    """
    if not all(weight > 0 for weight in weights.values()):
        raise ValueError(
            "Weights must be positive; filter out the sources that are not to be packed."
        )
    keyed_docs = doc_lengths.select(
        "doc_id", "doc_tokens", "source", F.to_json(F.array("source")).alias("name")
    )
    doc_offsets = with_exclusive_prefix_sum(
        keyed_docs, ["name", F.xxhash64("doc_id"), "doc_id"], "doc_tokens", "before"
    )
    doc_offsets = materialize(doc_offsets, "queues")
    weight_exprs = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    sources = doc_offsets.groupBy("name").agg(
        F.min("before").alias("queue"),
        (F.sum("doc_tokens") * F.max(F.coalesce(*weight_exprs, F.lit(1.0)))).alias(
            "claim"
        ),
    )
    total_weighted_tokens = (
        sources.agg(F.sum(F.col("claim").cast("decimal(38, 9)"))).first()[0] or 1
    )
    quantum = F.greatest(
        F.ceil(
            F.col("claim") / float(total_weighted_tokens) * window * CREDIT_PER_TOKEN
        ),
        F.lit(1),
    )
    source_credits = sources.withColumns(
        {"quantum": quantum, "head_start": F.pmod(F.xxhash64("name"), F.lit(unit_cost))}
    )
    return lookup_join(doc_offsets, source_credits, "name").selectExpr(
        "CAST(doc_id AS bigint)",
        "doc_tokens",
        "queue",
        "before - queue AS ahead",
        "quantum",
        "head_start",
    )


def _run_deficit_round_robin(
    backlog: np.ndarray, quanta: np.ndarray, deficits: np.ndarray, unit_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run rounds until all queues are empty; return each emitted chunk's offset in the concatenated queues and size."""
    unit_cost = unit_tokens * CREDIT_PER_TOKEN
    heads = lengths_to_offsets(backlog)[:-1]
    starts = []
    sizes = []
    while backlog.any():
        n_units, deficits = np.divmod(deficits + quanta, unit_cost)
        emitted = np.minimum(n_units * unit_tokens, backlog)
        starts.append(heads[emitted > 0])
        sizes.append(emitted[emitted > 0])
        heads = heads + emitted
        backlog = backlog - emitted
    return np.concatenate(starts), np.concatenate(sizes)


def _fill_windows(doc_spans: pa.Table, window: int, unit_tokens: int) -> pa.Table:
    """Schedule one batch of rounds and split the emitted chunks into pieces at document and window boundaries."""
    doc_spans = doc_spans.sort_by([("queue", "ascending"), ("ahead", "ascending")])
    columns = {name: doc_spans[name].to_numpy() for name in doc_spans.column_names}
    queue_starts = np.flatnonzero(run_start_mask(columns["queue"]))
    span_starts = lengths_to_offsets(columns["length"])
    backlog = np.add.reduceat(columns["length"], queue_starts)
    starts, sizes = _run_deficit_round_robin(
        backlog,
        columns["quantum"][queue_starts],
        columns["deficit"][queue_starts],
        unit_tokens,
    )

    positions = columns["position"][0] + lengths_to_offsets(sizes)[:-1]
    n_crossings = (positions + sizes - 1) // window - positions // window
    window_boundaries = (
        concat_ranges(positions // window + 1, n_crossings) * window
        + (starts - positions)[lengths_to_segment_ids(n_crossings)]
    )
    boundaries = np.unique(np.concatenate([span_starts, starts, window_boundaries]))

    search_piece_starts = partial(np.searchsorted, v=boundaries[:-1], side="right")
    chunk_order = np.argsort(starts)
    span_indices = search_piece_starts(span_starts) - 1
    chunk_indices = chunk_order[search_piece_starts(starts[chunk_order]) - 1]
    sequence_ids, offsets = np.divmod(
        positions[chunk_indices] + boundaries[:-1] - starts[chunk_indices], window
    )
    return pa.table(
        {
            "doc_id": columns["doc_id"][span_indices],
            "start": columns["start"][span_indices]
            + boundaries[:-1]
            - span_starts[span_indices],
            "length": np.diff(boundaries),
            "sequence_id": sequence_ids,
            "offset": offsets,
        }
    )


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per training sequence: ``input_ids``, plus its pieces' ``doc_ids`` and ``offsets`` for masking.

    A short sequence is padded to ``window``, unless its length is a power of two.
    """

    @F.arrow_udf("array<int>")
    def concat_and_pad(blobs: pa.Array) -> pa.Array:
        rows = [
            np.frombuffer(b"".join(parts), TOKEN_ID_DTYPE).astype(np.int32)
            for parts in blobs.to_pylist()
        ]
        sizes = [len(row) if len(row).bit_count() == 1 else window for row in rows]
        rows = [
            np.pad(row, (0, size - len(row)), constant_values=pad_id)
            for row, size in zip(rows, sizes)
        ]
        return to_list_array(lengths_to_offsets(sizes), np.concatenate(rows))

    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat_and_pad("parts.ids").alias("input_ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
