"""Test the array utilities shared by the corpus operators against plain Python."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    compute_components,
    documents,
    split_lowercase_words,
    prose,
    words_of,
)
from wattledger.llm import blocks
from wattledger.llm.arrays import sort_hashes
from wattledger.llm.inputs import deduplicate_by_id
from wattledger.llm.links import SpanningForest
from wattledger.llm.words import split_words
from wattledger.scratch import materialize


@given(st.lists(st.none() | st.text("ab é\x00\n\t\xa0", max_size=40), min_size=1))
def test_splits_words_and_hashes_without_collisions(texts):
    result = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    words = [
        result.data[start:stop].tobytes().decode()
        for start, stop in zip(result.starts, result.ends)
    ]
    assert words == [word for text in texts for word in words_of(text)]
    assert result.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(words, result.hashes())))
        == len(set(words))
        == len(set(result.hashes()))
    )


@given(st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1)))
def test_sort_hashes_is_stable(values):
    sorted_hashes, order = sort_hashes(np.array(values, np.uint64))
    assert list(zip(sorted_hashes.tolist(), order.tolist())) == sorted(
        zip(values, range(len(values)))
    )


@given(st.lists(st.tuples(*[st.integers(-(2**63), 2**63 - 1)] * 2), min_size=1))
def test_pack_unpack_round_trip(pairs):
    assert blocks.unpack(blocks.pack(np.array(pairs).T)).T.tolist() == [
        list(pair) for pair in pairs
    ]


@given(
    st.sets(
        st.tuples(st.integers(0, 29), st.integers(0, 29)).filter(
            lambda edge: edge[0] < edge[1]
        ),
        min_size=1,
    )
)
def test_spanning_forest_tracks_components_and_link_counts(edges):
    ids = np.arange(30) * 7 % 31
    forest = SpanningForest(ids, np.ones(30, np.int64))
    for batch in np.array_split(np.array(list(edges)), 3):
        forest.link(*batch.T)
    expected = compute_components(
        ids, [(ids[left], ids[right]) for left, right in edges]
    )
    actual = {
        row["node"]: (row["root"], row["n_links"]) for row in forest.rows().to_pylist()
    }
    assert actual == {node: entry for node, entry in expected.items() if entry[1]}


@pytest.mark.parametrize("route", [[7], [3, 4], [2, 3, 2]])
def test_blocks_receive_global_key_totals_for_any_shuffle_fanout(spark, route):
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, 200) for seed in range(30))]
    blocks_df = materialize(
        blocks.build_word_blocks(documents(spark, enumerate(texts), 5), "doc_id"),
        "blocks",
    )

    def count_terms(block):
        order = np.argsort(block.vocabulary)
        return block.vocabulary[order], [np.bincount(block.terms)[order]]

    def build_totals_table(block, totals):
        return pa.table(
            {
                "word": np.sort(block.vocabulary).view(np.int64),
                "is_first": totals[0],
                "total": totals[1],
            }
        )

    totals_df = materialize(
        blocks.aggregate_totals(blocks_df, [], count_terms, route), "replies"
    )
    actual = blocks.map_blocks(
        blocks_df,
        [totals_df],
        build_totals_table,
        "word bigint, is_first bigint, total bigint",
    ).collect()
    corpus = " ".join(word for text in texts for word in split_lowercase_words(text))
    expected = Counter(split_words(pa.array([corpus])).hashes().view(np.int64).tolist())
    assert all(row.total == expected[row.word] for row in actual)
    assert sorted(row.word for row in actual if row.is_first) == sorted(expected)


@pytest.mark.parametrize(
    "words, hops", [(0, 1), (10**9, 1), (10**11, 2), (2 * 10**13, 3)]
)
def test_shuffle_fanout_stays_bounded_as_corpus_grows(spark, words, hops):
    fanouts = blocks.plan_shuffle_fanout(
        spark.createDataFrame([(words,)], "n_terms bigint")
    )
    assert len(fanouts) == hops and max(fanouts) <= blocks.MOST_RECEIVERS
    assert np.prod(fanouts) * blocks.TERMS_PER_SHARD >= words


def test_deduplicate_by_id_keeps_max_text(spark):
    docs = documents(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c"), (3, "d")],
    )
    deduplicated_df = deduplicate_by_id(docs, "doc_id", "text").select("doc_id", "text")
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        (1, "b"),
        (2, None),
        (3, "d"),
    ]
