"""Test the token-group matrix Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import duckdb
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    compute_components,
    documents,
    replace_random_words,
    split_lowercase_words,
    prose,
    with_placeholder_columns,
)
from tests.support import table_rows
from wattledger.llm import jaccard_join, queries
from wattledger.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates


def build_shingles(text: str | None) -> set[tuple]:
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def assert_components_match(
    result_df,
    texts: dict[int, str | None],
    threshold_pct: int = 75,
    count_links: bool = True,
) -> None:
    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in texts.items()}

    def meets_threshold(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    components = compute_components(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if meets_threshold(shingle_sets[a], shingle_sets[b])
        ],
    )
    columns = ["doc_id", "n_shingles", "component_id"] + ["n_links"] * count_links
    assert result_df.dtypes == [(name, "bigint") for name in columns]
    assert collect_by_id(result_df) == {
        doc_id: (doc_id, len(shingles), *components[doc_id])[: len(columns)]
        for doc_id, shingles in shingle_sets.items()
    }


@pytest.mark.parametrize(
    "percent, group_size", [(75, 256), (75, 4), (40, 16), (100, 8)]
)
def test_clusters_chains_and_boilerplate_match_brute_force(spark, percent, group_size):
    rng = random.Random(percent)
    chain_words = prose("ribbon", 700).split()
    texts = [
        replace_random_words(prose(seed % 8, 120), seed, rng.randrange(6))
        for seed in range(160)
    ]
    texts += [
        replace_random_words(prose("hot", 150), rng.randrange(60), 2)
        for _ in range(120)
    ]
    texts += [
        " ".join(chain_words[start : start + rng.randrange(80, 110)])
        for start in range(0, 600, 7)
    ]
    texts += [
        f"{prose('licence', 100)} {prose(('own', seed // 2), seed)}"
        for seed in range(50)
    ]
    texts += [" ".join(rng.choices("abA", k=rng.randrange(40))) for _ in range(100)]
    texts_by_id = dict(zip(rng.sample(range(-500, 10_000), len(texts)), texts))
    result_df = cluster_near_duplicates(
        documents(spark, texts_by_id.items(), 5), percent, group_size=group_size
    )
    assert_components_match(result_df, texts_by_id, percent)


@pytest.mark.parametrize("edits, count_links", [(1, True), (2, False)])
def test_skips_pairwise_comparisons_within_dense_cluster(
    spark, monkeypatch, edits, count_links
):
    find_candidates = jaccard_join._meetings
    candidate_counts = []

    def find_candidates_spy(*args):
        candidate_counts.append(find_candidates(*args).count())
        return find_candidates(*args)

    monkeypatch.setattr(jaccard_join, "_meetings", find_candidates_spy)
    texts = {
        seed: replace_random_words(prose("crowd", 100), seed, n_edits)
        for seed, n_edits in enumerate([0, *[edits] * 800, 3, 3, 4])
    }
    result_df = cluster_near_duplicates(
        documents(spark, texts.items()), group_size=4, count_links=count_links
    )
    assert_components_match(result_df, texts, count_links=count_links)
    # Only the last three texts need comparing with the groups in the dense cluster, which has 100 or 800 variants.
    assert candidate_counts[0] <= 3 * min(100**edits, 800) / 4 + 6


def test_similarity_threshold_is_inclusive(spark):
    def build_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{index}" for index in range(n_shingles + 4))

    texts = {
        1: build_text("a", 100),
        2: build_text("a", 75),
        3: build_text("b", 100),
        4: build_text("b", 74),
    }
    components = collect_by_id(cluster_near_duplicates(documents(spark, texts.items())))
    assert [components[doc_id].component_id for doc_id in texts] == [1, 1, 3, 4]


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_texts = [
        replace_random_words(prose("long", 80_000), 1, n_edits) for n_edits in (0, 99)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "ONE",
                "two words",
                "äöü",
                "ÄÖÜ",
                *long_texts,
            ]
        )
    )
    docs_df = documents(spark, [*texts.items(), (3, "one"), (4, None), (None, "one")])
    docs_df = with_placeholder_columns(
        docs_df, "component_id", "tokens", "n_links", "row"
    )
    assert_components_match(cluster_near_duplicates(docs_df), texts)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        *range(14),
        24,
        25,
        26,
    ]


@pytest.mark.parametrize("texts", [[], [None, ""], ["alone"]])
def test_handles_input_without_similar_pairs(spark, texts):
    assert_components_match(
        cluster_near_duplicates(documents(spark, enumerate(texts))),
        dict(enumerate(texts)),
    )


def test_sample_matches_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in table_rows(sample_dir, "documents")}
    assert_components_match(queries.near_duplicate_documents(spark, sample_dir), texts)


def test_sample_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.NEAR_DUPLICATE_DOCUMENTS_SQL).fetchall()
    assert sorted(
        queries.near_duplicate_documents(spark, sample_dir).collect()
    ) == sorted(expected)
