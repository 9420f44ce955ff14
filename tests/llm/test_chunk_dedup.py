"""Test content-defined chunking against a bytewise hash, and passage deduplication against a sliding-window search."""

import random

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    prose,
    with_placeholder_columns,
    words_of,
)
from tests.support import table_rows
from wattledger.llm import chunk_dedup, queries
from wattledger.llm.chunk_dedup import (
    CHUNK_WORDS,
    chunk_texts,
    gear_hashes,
    remove_repeated_passages,
)
from wattledger.llm.words import split_words


def find_repeated_word_positions(rows, window: int = 50) -> dict[int, set[int]]:
    """Return, for each document, the word positions covered by a previously seen window."""
    seen, repeated = set(), {}
    for doc_id, text in sorted(rows):
        words, repeated[doc_id] = words_of(text), set()
        for start in range(len(words) - window + 1):
            if (window_hash := hash(tuple(words[start : start + window]))) in seen:
                repeated[doc_id].update(range(start, start + window))
            seen.add(window_hash)
    return repeated


def removed_words(text: str | None, row) -> set[int]:
    """Return the word positions in the row's removed spans, asserting that its text and removed word count match."""
    remaining_text, positions = text, set()
    for start, stop in reversed(row.removed_spans):
        remaining_text = remaining_text[:start] + remaining_text[stop:]
        positions.update(range(len(words_of(text[:start])), len(words_of(text[:stop]))))
    assert (row.text, row.removed_words) == (remaining_text, len(positions))
    return positions


def test_gear_hashes_match_bytewise_rolling_hash():
    texts = [*EDGE_CASE_TEXTS, prose(1, 100), "b", "c d"]
    expected = []
    for text in texts:
        state = 0
        for word in words_of(text):
            for byte in word.encode() + b" ":
                state = ((state << 1) + int(chunk_dedup.GEAR_TABLE[byte])) % 2**32
            expected.append(state)
    assert gear_hashes(split_words(pa.array(texts))).tolist() == expected


def test_chunks_vary_in_size_cover_text_and_are_stable_under_insertion():
    head, tail = prose(1, 500), prose(2, 1500)
    (n_original, n_null, n_edited), sizes, digests = chunk_texts(
        pa.array([f"{head} {tail}", None, f"{head} put in between {tail}"])
    )
    assert (sizes[:n_original].sum(), n_null, sizes[-n_edited:].sum()) == (
        2000,
        0,
        2003,
    )
    assert set(sizes) == set(range(1, CHUNK_WORDS + 1))
    assert len(set(digests[:n_original]) - set(digests[n_original:])) <= 4


def test_removes_injected_passages_exactly_and_keeps_first_occurrences(spark):
    rng = random.Random(5)
    passages = [
        prose(("passage", length), length)
        for length in (20, 49, 50, 51, 52, 60, 75, 120, 400)
    ]
    rows = []
    for doc_id in range(150):
        shared = [
            passage.replace(" ", rng.choice([" ", "\n", "  "]))
            for passage in rng.choices(passages, k=2)
        ]
        unique = [
            f"<{doc_id}.{part} {prose((doc_id, part), rng.randrange(60))} {doc_id}.{part}>"
            for part in range(3)
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        unique[0] * (doc_id % 3),
                        shared[0],
                        unique[1],
                        shared[1],
                        unique[2] * (doc_id % 2),
                    ]
                ),
            )
        )
    result = collect_by_id(remove_repeated_passages(documents(spark, rows)))
    assert {
        doc_id: removed_words(text, result[doc_id]) for doc_id, text in rows
    } == find_repeated_word_positions(rows)


def test_empties_exact_duplicates_and_keeps_edits_in_near_duplicates(spark):
    text = prose("long", 60_000)
    rows = [
        (7, text),
        (8, text),
        (9, replace_random_words(text, 1, 20)),
        *((doc_id, prose("hot", 80)) for doc_id in range(10, 300)),
    ]
    result = collect_by_id(remove_repeated_passages(documents(spark, rows)))
    assert {
        doc_id: removed_words(text, result[doc_id]) for doc_id, text in rows
    } == find_repeated_word_positions(rows)
    assert [doc_id for doc_id, row in sorted(result.items()) if row.text] == [7, 9, 10]


def test_edge_case_rows_and_extra_columns_pass_through(spark):
    passage = prose(1, 60)
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:-1]),
        (20, passage),
        (20, passage),
        (20, "a"),
        (None, passage),
        (21, passage),
    ]
    docs_df = with_placeholder_columns(
        documents(spark, rows), "row", "edges", "cut", "start", "removed_words"
    )
    result = collect_by_id(remove_repeated_passages(docs_df))
    assert {doc_id: row.text for doc_id, row in result.items()} == {
        **dict(rows[:-5]),
        20: passage,
        21: "",
    }
    assert {row[4:9] for row in result.values()} == {
        ("row", "edges", "cut", "start", n_removed) for n_removed in (0, 60)
    }


@pytest.mark.parametrize("texts", [[], [None], ["", " "]])
def test_input_without_words_is_unchanged(spark, texts):
    result_df = remove_repeated_passages(documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    assert [(row.text, row.removed_spans) for row in result_df.collect()] == [
        (text, []) for text in texts
    ]


def test_removes_long_repeats_and_keeps_unique_text_in_sample(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in table_rows(sample_dir, "documents")]
    result = collect_by_id(queries.deduplicated_passages(spark, sample_dir))
    removed = {doc_id: removed_words(text, result[doc_id]) for doc_id, text in rows}
    long_repeats = find_repeated_word_positions(rows)
    short_repeats = find_repeated_word_positions(rows, window=3)
    n_missed = sum(len(long_repeats[doc_id] - removed[doc_id]) for doc_id in removed)
    assert n_missed <= 0.001 * sum(map(len, long_repeats.values()))
    assert all(removed[doc_id] <= short_repeats[doc_id] for doc_id in removed)
