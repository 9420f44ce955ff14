"""Test the backtracking BPE encoder and lookup-table decoder against the ``tokenizers`` library."""

import hashlib
import json
import random
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_placeholder_columns,
)
from tests.support import table_rows
from wattledger.llm import queries
from wattledger.llm.bpe import (
    BacktrackingEncoder,
    BytePairCodec,
    decode_ids,
    encode_texts,
)
from wattledger.llm.segments import CachedSegmentEncoder, read_tokenizer

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0  　aeé1'.,-=#",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "—",
    "語",
]


@pytest.fixture(scope="module")
def spec(spark):
    return read_tokenizer(spark, queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(spec):
    return Tokenizer.from_str(spec)


@pytest.fixture(scope="module")
def encoder(spec):
    return BacktrackingEncoder(json.loads(spec))


@pytest.fixture(scope="module")
def codec(spark, spec):
    return BytePairCodec(spark, spec)


def encode_with_reference(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(encoder, library, texts):
    assert CachedSegmentEncoder(encoder.encode_segments).encode(
        pa.array(texts)
    ).to_pylist() == encode_with_reference(library, texts)


def test_backtracking_matches_reference_for_concatenated_tokens(encoder, library):
    rng = random.Random(1)
    texts = [
        library.decode(rng.choices(range(50_256), k=4)).replace(" ", "")
        for _ in range(20_000)
    ]
    assert encoder.encode_segments(texts) == encode_with_reference(library, texts)


@pytest.mark.parametrize("unit", ["a", "ab", "=-", "0", " "])
def test_encodes_very_long_word_in_linear_time(encoder, library, unit):
    start_time = time.process_time()
    encoded = encoder.encode_segments([unit * 100_001])
    assert time.process_time() - start_time < 20
    assert encoded == encode_with_reference(library, [unit * 100_001])


def test_cache_eviction_does_not_change_results(encoder, library):
    cached_encoder = CachedSegmentEncoder(encoder.encode_segments, max_bytes=2000)
    for seed in range(20):
        assert cached_encoder.encode(
            pa.array([prose(seed, 200)])
        ).to_pylist() == encode_with_reference(library, [prose(seed, 200)])


def test_round_trips_edge_case_long_and_duplicate_rows(spark, codec, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (None, prose(1, 100_000)),
    ]
    result = decode_ids(
        encode_texts(
            with_placeholder_columns(documents(spark, rows), "ids", "decoded"), codec
        ),
        codec,
    ).collect()
    assert len(result) == len(rows)
    assert [row.ids for row in result] == encode_with_reference(
        library, [row.text for row in result]
    )
    assert [row.decoded for row in result] == [row.text or "" for row in result]
    single_pass_rows = documents(spark, rows).select(codec.round_trip("text")).collect()
    assert sorted(round_trip for (round_trip,) in single_pass_rows) == sorted(
        (row.ids, row.decoded) for row in result
    )
    assert decode_ids(encode_texts(documents(spark, []), codec), codec).collect() == []


def test_decoding_matches_reference_for_arbitrary_ids(spark, codec, library):
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(300), 50_256, 60_000], k=size % 9) for size in range(500)
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -1, 64]]], "ids array<int>"
    )
    expected = [*library.decode_batch(id_lists, skip_special_tokens=False), "", "a"]
    assert [row.decoded for row in decode_ids(ids_df, codec).collect()] == expected


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="Only plain byte-level BPE"):
        BytePairCodec(spark, read_tokenizer(spark, queries.WORD_TOKENIZER))


def test_sample_digests_match_reference(spark, sample_dir, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = table_rows(sample_dir, "documents")
    result = collect_by_id(queries.token_round_trip(spark, sample_dir))
    assert len(result) == len(rows)
    for row, ids in zip(
        rows, encode_with_reference(library, [row["text"] for row in rows])
    ):
        decoded = library.decode(ids, skip_special_tokens=False)
        assert result[row["doc_id"]][1:] == (
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(decoded),
        )
