"""Test sequence packing: lossless round trips, per-window source mixture and a sequential deficit round-robin reference."""

import json
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_placeholder_columns,
)
from tests.support import table_rows
from wattledger.llm import packing, queries
from wattledger.llm.segments import read_tokenizer


@pytest.fixture(scope="module")
def spec(spark):
    return read_tokenizer(spark, queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(spec):
    tokenizer = Tokenizer.from_str(spec)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        packing.END_ID,
    ]


@pytest.fixture(scope="module")
def lengths(spark):
    rng = random.Random(4)
    sources = rng.choices(["web", "books", "code", None], [10, 4, 2, 1], k=400)
    rows = [
        (doc_id, source, rng.choice([1, 30, 200, 1500]))
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(
        rows, "doc_id bigint, source string, doc_tokens bigint"
    )


def sum_contiguous_lengths(pieces, key: str, start_col: str) -> dict[int, int]:
    """Return the total length per key, asserting that its pieces start at 0 and have no gaps or overlaps."""
    ends = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[start_col]):
        assert piece[start_col] == ends[piece[key]] and piece.length > 0
        ends[piece[key]] += piece.length
    return dict(ends)


def assert_windows_are_full(pieces, window_size: int) -> None:
    n_full, remainder = divmod(sum(piece.length for piece in pieces), window_size)
    assert sum_contiguous_lengths(pieces, "sequence_id", "offset") == dict(
        enumerate([window_size] * n_full + [remainder] * (remainder > 0))
    )


def compute_window_mixtures(plan_df, lengths_df) -> list[Counter]:
    windows = defaultdict(Counter)
    for piece in plan_df.join(lengths_df, "doc_id").collect():
        windows[piece.sequence_id][piece.source] += piece.length
    return [windows[sequence_id] for sequence_id in range(len(windows))]


@pytest.mark.parametrize("stretch_turns, partitions", [(1, 7), (5, 2), (10_000, 1)])
def test_plan_matches_sequential_deficit_round_robin(
    lengths, stretch_turns, partitions
):
    window_size = 256
    chunk_size = 8
    weights = {"code": 3, None: 0.4}
    chunk_cost = chunk_size * packing.CREDIT_PER_TOKEN
    queues = {}
    for row in (
        packing.queue_documents(lengths, weights, window_size, chunk_cost)
        .orderBy("queue", "ahead")
        .collect()
    ):
        queue = queues.setdefault(
            row.queue, {"quantum": row.quantum, "deficit": row.head_start, "tokens": []}
        )
        queue["tokens"] += [
            (row.doc_id, position) for position in range(row.doc_tokens)
        ]
    expected = []
    while any(queue["tokens"] for queue in queues.values()):
        for queue in queues.values():
            n_chunks, queue["deficit"] = divmod(
                queue["deficit"] + queue["quantum"], chunk_cost
            )
            expected += queue["tokens"][: n_chunks * chunk_size]
            del queue["tokens"][: n_chunks * chunk_size]

    plan_df = packing.plan_pieces(
        lengths.repartition(partitions), weights, window_size, chunk_size, stretch_turns
    )
    pieces = plan_df.orderBy("sequence_id", "offset").collect()
    assert [
        (piece.doc_id, piece.start + i) for piece in pieces for i in range(piece.length)
    ] == expected
    assert_windows_are_full(pieces, window_size)


def test_each_window_matches_corpus_source_mixture(lengths):
    windows = compute_window_mixtures(
        packing.plan_pieces(lengths, window=1024, stretch_turns=4), lengths
    )
    corpus_counts = sum(windows, Counter())
    cumulative_counts = Counter()
    for n_windows, window in enumerate(windows[:-1], start=1):
        cumulative_counts += window
        for source, n_tokens in corpus_counts.items():
            target = 1024 * n_tokens / corpus_counts.total()
            assert abs(window[source] - target) <= 32
            assert abs(cumulative_counts[source] - n_windows * target) <= 32


def test_weight_increases_source_share_until_exhausted(lengths):
    windows = compute_window_mixtures(
        packing.plan_pieces(lengths, {"code": 4}, window=1024), lengths
    )
    corpus_counts = sum(windows, Counter())
    target = (
        1024
        * 4
        * corpus_counts["code"]
        / (corpus_counts.total() + 3 * corpus_counts["code"])
    )
    n_code_windows = int(corpus_counts["code"] / target)
    assert all(
        abs(window["code"] - target) <= 32 for window in windows[:n_code_windows]
    )
    assert not any(window["code"] for window in windows[n_code_windows + 2 :])
    with pytest.raises(ValueError, match="must be positive"):
        packing.plan_pieces(lengths, {"code": 0})


def test_handles_more_sources_than_tokens_per_window(spark):
    lengths_df = spark.range(600).selectExpr(
        "id AS doc_id", "string(id) AS source", "id % 40 + 1 AS doc_tokens"
    )
    pieces = packing.plan_pieces(lengths_df, window=64, stretch_turns=16).collect()
    assert sum_contiguous_lengths(pieces, "doc_id", "start") == {
        doc_id: doc_id % 40 + 1 for doc_id in range(600)
    }
    assert_windows_are_full(pieces, 64)


def test_round_trips_edge_case_long_and_duplicate_rows(spark, spec, ids_of):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000), *[prose(2, 50)] * 20]))
    rows = [
        (doc_id, text, None, [None, "", "null", "web"][doc_id % 4])
        for doc_id, text in texts.items()
    ]
    docs = with_placeholder_columns(
        documents(spark, [*rows, rows[3], (None, "no id")]),
        "ids",
        "start",
        "length",
        "offset",
    )
    sequences_df = packing.assemble_sequences(
        packing.pack_documents(docs, spec, window=512), 512
    )
    actual = defaultdict(list)
    for row in sequences_df.orderBy("sequence_id").collect():
        for doc_id, start, stop in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.n_tokens]
        ):
            actual[doc_id] += row.input_ids[start:stop]
    assert actual == {doc_id: ids_of(text) for doc_id, text in texts.items()}


def test_token_ids_match_reference_tokenizer_on_random_special_characters(
    spark, spec, ids_of
):
    rng = random.Random(8)
    fragments = [
        *" \t\n\x0b\x85\xa0\u2003aeΣİ1'.,-\u0301\u0338<",
        "'s",
        "<|endoftext|>",
        "語",
    ]
    texts = ["".join(rng.choices(fragments, k=i % 20)) for i in range(5000)] + [
        "a<|startoftext|>b"
    ]
    tokens_df = packing.tokenize(
        documents(spark, enumerate(texts)), spec, packing.END_ID, page_tokens=4
    ).orderBy("doc_id")
    actual = [
        np.frombuffer(b"".join(row.pages), packing.TOKEN_ID_DTYPE).tolist()
        for row in tokens_df.collect()
    ]
    assert actual == list(map(ids_of, texts))


def test_rejects_context_dependent_tokenizer(spark):
    spec = json.loads(read_tokenizer(spark, queries.BYTE_TOKENIZER))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(Exception, match="other ids word by word"):
        packing.tokenize(
            documents(spark, [(1, "a")]),
            json.dumps(spec),
            packing.END_ID,
            packing.WINDOW,
        ).collect()


@pytest.mark.parametrize(
    "tokens, padded", [(0, []), (8, [8]), (9, [64]), (65, [64, 1])]
)
def test_pads_sequences_unless_length_is_power_of_two(spark, spec, tokens, padded):
    pieces_df = packing.pack_documents(
        documents(spark, [(doc_id, "") for doc_id in range(tokens)]), spec, window=64
    )
    rows = (
        packing.assemble_sequences(pieces_df, 64, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    assert [len(row.input_ids) for row in rows] == padded
    assert [token for row in rows for token in row.input_ids] == [2] * tokens + [7] * (
        sum(padded) - tokens
    )


def test_sample_pieces_cover_each_token_exactly_once(spark, sample_dir, ids_of):
    expected = {
        row["doc_id"]: ids_of(row["text"])
        for row in table_rows(sample_dir, "documents")
    }
    result_df = queries.packed_pieces(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes[:7]] == ["bigint"] * 7
    pieces = result_df.collect()
    assert sum_contiguous_lengths(pieces, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in expected.items()
    }
    assert_windows_are_full(pieces, packing.WINDOW)
    for piece in pieces:
        ids = expected[piece.doc_id]
        checksum = zlib.crc32(
            np.array(ids[piece.start : piece.start + piece.length], "<u4")
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (checksum, len(ids))
