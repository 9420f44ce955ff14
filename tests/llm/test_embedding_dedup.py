"""Test HNSW search and near-duplicate embedding clusters against brute-force results."""

import numpy as np
import pytest

from tests.llm.corpora import (
    collect_by_id,
    compute_components,
    with_placeholder_columns,
)
from tests.support import table_rows
from wattledger.llm import hnsw, queries
from wattledger.llm.embedding_dedup import (
    SearchConfig,
    Shard,
    tune_beam_width,
    find_near_duplicate_vectors,
)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")


def compute_exact_components(ids, vectors) -> dict[int, tuple[int, int]]:
    unit_vectors = normalize_vectors(np.array(vectors))
    left, right = np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1))
    return compute_components(ids, zip(np.take(ids, left), np.take(ids, right)))


def collect_components(result_df) -> dict[int, tuple[int, int]]:
    assert result_df.dtypes == [
        *((name, "bigint") for name in ("vec_id", "n_links", "component_id")),
        ("kept", "boolean"),
    ]
    rows = collect_by_id(result_df)
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows.values())
    return {vec_id: (row.component_id, row.n_links) for vec_id, row in rows.items()}


@pytest.fixture(scope="module")
def shard():
    vectors_f64 = normalize_vectors(
        np.random.default_rng(1).standard_normal((3000, 32))
    )
    vectors_f32 = vectors_f64.astype(np.float32)
    return Shard(
        np.arange(3000),
        np.ones(3000, np.int64),
        vectors_f64,
        vectors_f32,
        hnsw.build_index(vectors_f32),
    )


def test_wider_beam_improves_recall(shard):
    assert [len(layer) for layer in shard.layers] == [11, 187, 3000]
    query_vectors = normalize_vectors(
        np.random.default_rng(2).standard_normal((200, 32))
    ).astype(np.float32)
    true_neighbours = np.argsort(-query_vectors @ shard.vectors.T)[:, :10]

    def compute_recall(beam_width: int) -> float:
        _, retrieved = hnsw.search(
            shard.vectors, shard.layers, query_vectors, beam_width
        )
        return np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(true_neighbours, retrieved)
            ]
        )

    assert compute_recall(10) < compute_recall(100) > 0.97


def test_tuning_increases_beam_width_for_sparse_graph(shard):
    sparse_shard = shard._replace(
        layers=[
            np.where(np.arange(layer.shape[1]) < 8, layer, -1) for layer in shard.layers
        ]
    )
    results = [
        tune_beam_width(variant, shard.vectors, SearchConfig(audit_size=64))
        for variant in (shard, sparse_shard)
    ]
    assert results[0][0] < results[1][0]
    assert all(recall >= SearchConfig().min_recall for _, recall in results)


def test_finds_clusters_pairs_and_chains_across_shards(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((1200, 32))
    dense_cluster = centres[0] + 0.16 * rng.standard_normal((700, 32))
    noisy_copies = centres[:500] + 0.3 * rng.standard_normal((500, 32))
    chain = np.pad(
        [[np.cos(angle), np.sin(angle)] for angle in np.arange(0, 5, 0.25)],
        ((0, 0), (0, 30)),
    )
    vectors = np.vstack(
        [
            centres,
            dense_cluster,
            noisy_copies,
            chain,
            [centres[1]] * 300,
            7 * centres[600:650],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()

    actual = collect_components(
        find_near_duplicate_vectors(
            create_embeddings_df(spark, zip(ids, vectors.tolist())),
            SearchConfig(shard_size=450),
        )
    )
    expected = compute_exact_components(ids, vectors)
    assert all(actual[vec_id][1] <= expected[vec_id][1] for vec_id in ids)
    assert all(expected[actual[vec_id][0]][0] == expected[vec_id][0] for vec_id in ids)
    assert sum(degree for _, degree in actual.values()) >= 0.99 * sum(
        degree for _, degree in expected.values()
    )
    assert (
        np.mean([actual[vec_id][0] == expected[vec_id][0] for vec_id in ids]) >= 0.995
    )


def test_applies_similarity_threshold_in_double_precision(spark):
    above, below = (
        [cosine, sign * (1 - cosine**2) ** 0.5]
        for cosine, sign in ((0.95 + 1e-12, 1), (0.95 - 1e-12, -1))
    )
    result_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, enumerate([[1.0, 0.0], above, below]))
    )
    assert collect_components(result_df) == {0: (0, 1), 1: (0, 1), 2: (2, 0)}


def test_handles_edge_case_and_duplicate_rows(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    valid = {
        20: [1.0, 1.0],
        21: [1e300, 1e300],
        22: [1e-300, 1e-300],
        23: [-1.0, -1.0],
        24: [1.0, 1.0, 0.0],
    }
    valid |= {25: [2.0], 26: [3.0], 27: [1.0] * 5000, 28: [1.0] * 4999 + [0.0]}
    embeddings_df = create_embeddings_df(
        spark,
        [
            *enumerate(invalid),
            *valid.items(),
            (20, [1.0, 1.0]),
            (20, None),
            (None, [1.0, 1.0]),
        ],
    )
    expected_clusters = (
        dict.fromkeys([20, 21, 22], (20, 2))
        | dict.fromkeys([25, 26], (25, 1))
        | dict.fromkeys([27, 28], (27, 1))
    )
    actual = collect_components(
        find_near_duplicate_vectors(
            with_placeholder_columns(
                embeddings_df, "vector", "kept", "n_links", "shard"
            )
        )
    )
    assert (
        actual
        == {vec_id: (vec_id, 0) for vec_id in [*range(12), *valid]} | expected_clusters
    )


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]]])
def test_handles_input_without_similar_pairs(spark, vectors):
    actual = collect_components(
        find_near_duplicate_vectors(create_embeddings_df(spark, enumerate(vectors)))
    )
    assert actual == dict.fromkeys(range(len(vectors)), (0, 0))


def test_sample_with_injected_near_duplicates_matches_brute_force(
    spark, sample_dir, tmp_path
):
    originals = np.array(
        [row["embedding"] for row in table_rows(sample_dir, "embeddings")]
    )
    vectors = np.vstack([originals, originals[:50] + 0.1 * originals[50:100]])
    create_embeddings_df(spark, enumerate(vectors.tolist())).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    expected = compute_exact_components(range(len(vectors)), vectors)
    assert sum(degree for _, degree in expected.values()) >= 100
    assert (
        collect_components(queries.near_duplicate_embeddings(spark, str(tmp_path)))
        == expected
    )
