"""Test the quality classifier's optimiser against the published FTRL update rule, and its held-out accuracy."""

import math

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_fold,
    prose,
    with_placeholder_columns,
)
from tests.support import create_df, table_rows
from wattledger.llm import queries
from wattledger.llm.ftrl import SparseRows, TrainingConfig, fit, labelled_sample
from wattledger.llm.quality_classifier import (
    filter_by_quality,
    score_quality,
    train_quality_model,
)


def spam(seed: object, words: int) -> str:
    return prose(seed, words).replace(" ", "$$$ | ")


def create_labels_df(spark, rows):
    return create_df(
        spark,
        "doc_id bigint, quality int",
        [dict(zip(("doc_id", "quality"), row)) for row in rows],
    )


@pytest.fixture(scope="module")
def labelled(spark):
    docs = documents(
        spark,
        [
            (doc_id, (prose if doc_id % 2 else spam)(doc_id, 60))
            for doc_id in range(200)
        ],
    )
    return docs, create_labels_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(200)]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_quality_model(*labelled, bits=16)


def test_optimiser_matches_published_ftrl_update(spark):
    config = TrainingConfig(
        shards=1, epochs=3, passes=2, alpha=0.5, beta=1.0, l1=0.2, l2=0.1
    )
    features = [1.0, -2.0, 0.01]

    def compute_weights() -> list[float]:
        denominators = [
            (config.beta + math.sqrt(n_i)) / config.alpha + config.l2 for n_i in n
        ]
        return [
            -math.copysign(max(abs(z_i) - config.l1, 0), z_i) / denom
            for z_i, denom in zip(z, denominators)
        ]

    z, n = [0.0] * 3, [0.0] * 3
    for _ in range(config.epochs * config.passes):
        weights = compute_weights()
        error = 1 / (1 + math.exp(-np.dot(weights, features))) - 1
        for i, value in enumerate(features):
            gradient = error * value
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / config.alpha
            z[i] += gradient - sigma * weights[i]
            n[i] += gradient**2

    def read_examples(batch):
        return SparseRows(np.array([0, 3]), np.arange(3), np.array(features)), np.ones(
            (1, 1)
        )

    [fitted_weights] = fit(
        documents(spark, [(1, "one")], partitions=1), read_examples, 1, 3, config
    )
    assert fitted_weights.tolist() == pytest.approx(compute_weights(), rel=1e-4)
    assert fitted_weights[2] == 0


def test_held_out_recall_meets_thresholds(spark, sample_dir):
    result_df = queries.quality_scores(spark, sample_dir)
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    scored = collect_by_id(result_df)
    assert set(scored) == {row["doc_id"] for row in table_rows(sample_dir, "documents")}
    assert all(
        row.held_out == (get_fold(row.doc_id, 5) == 0) for row in scored.values()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored.values())
    held_out = [
        row
        for row in table_rows(sample_dir, "labels")
        if scored[row["doc_id"]].held_out
    ]
    for quality, min_recall in ((0, 0.7), (1, 0.95)):
        predictions = [
            scored[row["doc_id"]].predicted
            for row in held_out
            if row["quality"] == quality
        ]
        assert predictions.count(quality) >= min_recall * len(predictions) > 0


def test_held_out_labels_do_not_leak_into_training(spark, labelled, tmp_path):
    docs, labels = labelled
    flipped = [
        (doc_id, (doc_id + (get_fold(doc_id, 5) == 0)) % 2) for doc_id in range(200)
    ]
    results = []
    for name, variant_labels in (
        ("true", labels),
        ("flipped", create_labels_df(spark, flipped)),
    ):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        variant_labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        results.append(
            collect_by_id(queries.quality_scores(spark, f"{tmp_path}/{name}"))
        )
    assert results[0] == results[1]


def test_model_learns_word_order(spark):
    docs = documents(
        spark,
        [
            (doc_id, ("a b c " if doc_id % 2 else "c b a ") * 10)
            for doc_id in range(100)
        ],
    )
    model = train_quality_model(
        docs,
        create_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(100)]),
        bits=12,
    )
    assert all(
        row.predicted == row.doc_id % 2 for row in score_quality(docs, model).collect()
    )


def test_scoring_does_not_truncate_long_text(spark, model):
    prefix = prose("opening", 20_000)
    scored = collect_by_id(
        score_quality(
            documents(spark, [(1, prefix), (2, f"{prefix} {spam(1, 200_000)}")]), model
        )
    )
    assert (scored[1].predicted, scored[2].predicted) == (1, 0)


def test_scores_every_edge_case_and_duplicate_row(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (None, EDGE_CASE_TEXTS[3]),
    ]
    scored = score_quality(
        with_placeholder_columns(documents(spark, rows), "score", "predicted"), model
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if row.doc_id in (0, 1, 2)}) == 1
    assert len({row.score for row in scored if row.doc_id in (3, None)}) == 1


def test_filter_preserves_all_columns(spark, model):
    docs = with_placeholder_columns(
        documents(spark, [(1, prose("new", 80), "en", "web"), (2, spam("new", 80))]),
        "score",
    )
    assert (
        filter_by_quality(docs, model).collect() == docs.filter("doc_id = 1").collect()
    )


def test_sample_is_capped_and_ignores_partitioning_duplicates_and_unmatched_labels(
    spark, labelled
):
    docs, labels = labelled
    unmatched_labels = create_labels_df(
        spark, [(None, 1), *((doc_id, 1) for doc_id in range(1000, 2000))]
    )
    samples = []
    for inputs in (
        (docs, labels),
        (docs.union(docs).repartition(7), labels.union(labels).union(unmatched_labels)),
    ):
        with labelled_sample(*inputs, TrainingConfig(max_examples=30)) as sample_df:
            samples.append(sample_df.collect())
    assert len(samples[0]) == 30 and samples[0] == samples[1]


def test_training_handles_missing_labels_and_empty_input(spark, labelled):
    docs, _ = labelled
    model = train_quality_model(docs, create_labels_df(spark, [(1, None)]), bits=12)
    assert {row.score for row in score_quality(docs, model).collect()} == {0.5}
    empty_df = documents(spark, [])
    assert (
        score_quality(
            empty_df,
            train_quality_model(empty_df, create_labels_df(spark, []), bits=12),
        ).collect()
        == []
    )
