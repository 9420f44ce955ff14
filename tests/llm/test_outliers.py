"""Test text statistics against plain Python and robust estimates against an exact NumPy fit.

The low-quality texts in this module are synthetic test data.
"""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_placeholder_columns,
    words_of,
)
from tests.support import table_rows
from wattledger.llm import queries
from wattledger.llm.outliers import (
    STATISTICS,
    chi_squared_cdf,
    chi_squared_quantile,
    flag_outliers,
)
from wattledger.llm.text_statistics import text_statistics

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_text_with_symbols(seed: object, symbol_rate: float) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        word + "###" * (rng.random() < symbol_rate) for word in prose(seed, 150).split()
    )


def test_counts_match_plain_python(spark):
    rng = random.Random(3)
    repetitive = [
        "".join(rng.choices(["a ", "b ", "a\n", "\r\n", "# "], [9, 2, 2, 1, 1], k=k))
        for k in range(120)
    ]
    borderline = [
        f"{prose(1, 15)} {prose(2, n_filler)} {prose(1, 15)}" for n_filler in (69, 70)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive,
        *borderline,
        prose(1, 19),
        prose(1, 20),
        "\n".join([prose(4, 40_000)] * 2),
    ]
    actual = collect_by_id(
        text_statistics(documents(spark, enumerate(texts)), "doc_id").select(
            "doc_id", *BASE_COLUMNS
        )
    )
    assert [actual[doc_id][1:] for doc_id in range(len(texts))] == [
        compute_base_counts(text) for text in texts
    ]


def test_chi_squared_quantiles_match_reference_values():
    actual = [
        chi_squared_quantile(*args) for args in ((0.95, 1), (0.975, 5), (0.999, 10))
    ]
    assert actual == pytest.approx([3.841, 12.833, 29.588], abs=1e-3)


def test_distances_match_exact_fit_with_random_restarts(spark):
    texts = [
        make_text_with_symbols(doc_id, 0.9 if doc_id < 40 else 0.05)
        for doc_id in range(200)
    ]
    docs = documents(spark, enumerate(texts))
    features_df = (
        text_statistics(docs, "doc_id")
        .orderBy("doc_id")
        .selectExpr(*[expr for expr, _ in STATISTICS])
    )
    points = np.array(features_df.collect())
    n_features = len(STATISTICS)

    def fit_subset(subset: np.ndarray, coverage: float) -> tuple[float, np.ndarray]:
        consistency_factor = coverage / chi_squared_cdf(
            chi_squared_quantile(coverage, n_features), n_features + 2
        )
        scatter = consistency_factor * np.cov(subset.T, bias=True) + np.diag(
            [ridge**2 for _, ridge in STATISTICS]
        )
        centred = points - subset.mean(axis=0)
        return np.linalg.det(scatter), (centred @ np.linalg.inv(scatter) * centred).sum(
            axis=1
        )

    fits = []
    for seed in range(10):
        fit = fit_subset(
            np.random.default_rng(seed).choice(points, n_features + 1), 0.75
        )
        for _ in range(8):
            fit = fit_subset(points[np.argsort(fit[1])[:150]], 0.75)
        fits.append(fit)
    _, squared_distances = min(fits, key=lambda fit: fit[0])
    _, squared_distances = fit_subset(
        points[squared_distances <= chi_squared_quantile(0.975, n_features)], 0.975
    )

    results = flag_outliers(docs).orderBy("doc_id").collect()
    assert [row.distance for row in results] == pytest.approx(
        np.sqrt(squared_distances), rel=0.02
    )
    # At 20% contamination, the classical estimate masks the outliers while the robust estimate detects them.
    assert fit_subset(points, 0.9999)[1].max() < chi_squared_quantile(
        0.9999, n_features
    )
    assert [row.doc_id for row in results if not row.kept] == list(range(40))


def test_flags_outliers_per_language_and_source(spark):
    symbol_rates = {
        ("en", "books"): 0,
        ("en", "code"): 0.9,
        ("de", "code"): 0,
        (None, None): 0.9,
        ("en", None): 0,
    }
    rows, outlier_ids = [], set()
    for (lang, source), rate in symbol_rates.items():
        for i in range(30 if rate else 100):
            outlier_ids |= {len(rows)} if i == 0 else set()
            rows.append(
                (
                    len(rows),
                    make_text_with_symbols(len(rows), 0.9 - rate if i == 0 else rate),
                    lang,
                    source,
                )
            )
    # A group of two documents is too small to be fitted separately.
    rows += [
        (1000, make_text_with_symbols(1000, 0), "fr", "rare"),
        (1001, make_text_with_symbols(1001, 0.9), "fr", "rare"),
    ]
    results = flag_outliers(documents(spark, rows, 5)).collect()
    assert {row.doc_id for row in results if not row.kept} == outlier_ids | {1001}


def test_heavy_duplication_does_not_cause_false_outliers(spark):
    rows = [(doc_id, prose(min(doc_id, 40), 100), "en", "web") for doc_id in range(400)]
    assert all(row.kept for row in flag_outliers(documents(spark, rows)).collect())


def test_returns_result_for_every_edge_case_and_duplicate_row(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, prose(1, 100))] * 2,
        (None, prose(2, 100)),
    ]
    results = flag_outliers(
        with_placeholder_columns(
            documents(spark, rows), "kept", "words", "cohort", "n_words", "x0"
        )
    ).collect()
    assert Counter((row.doc_id, row.kept) for row in results) == Counter(
        (id, id in (50, None)) for id, _ in rows
    )
    assert all((row.distance is None) == row.base_failed for row in results)


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_keeps_nothing_when_no_documents_are_valid(spark, texts):
    assert [
        row.kept for row in flag_outliers(documents(spark, enumerate(texts))).collect()
    ] == [False] * len(texts)


def test_rejects_low_quality_and_keeps_high_quality_sample_documents(spark, sample_dir):
    result_df = queries.quality_outliers(spark, sample_dir)
    assert result_df.columns[:8] == ["doc_id", *BASE_COLUMNS, "kept"]
    results = collect_by_id(result_df)
    expected = {
        row["doc_id"]: compute_base_counts(row["text"])
        for row in table_rows(sample_dir, "documents")
    }
    assert {doc_id: row[1:7] for doc_id, row in results.items()} == expected
    eligible_labels = [
        row
        for row in table_rows(sample_dir, "labels")
        if not results[row["doc_id"]].base_failed
    ]
    for quality, min_recall in ((0, 0.6), (1, 0.95)):
        kept_flags = [
            results[row["doc_id"]].kept
            for row in eligible_labels
            if row["quality"] == quality
        ]
        assert kept_flags.count(quality) >= min_recall * len(kept_flags) > 0
