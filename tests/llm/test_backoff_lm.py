"""Test the backoff automaton against a reference implementation of interpolated Kneser-Ney."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    get_fold,
    split_lowercase_words,
    prose,
    with_placeholder_columns,
)
from tests.support import table_rows
from wattledger.llm import blocks, queries
from wattledger.llm.backoff_lm import score_documents

START, END = " start", " end"


class KneserNey:
    def __init__(self, texts, order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.mass = Counter()
        self.followers = Counter()
        self.discounts = {}
        for length, counts in self.counts.items():
            count_of_counts = Counter(counts.values())
            self.discounts[length] = (count_of_counts[1] + 1) / (
                count_of_counts[1] + 2 * count_of_counts[2] + 2
            )
            for ngram, count in counts.items():
                self.mass[ngram[:-1]] += count
                self.followers[ngram[:-1]] += 1

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [*[START] * (self.order - 1), *split_lowercase_words(text), END]
        return list(zip(*[tokens[offset:] for offset in range(self.order)]))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        discount = self.discounts[len(ngram)]
        if not self.mass[context]:
            return lower_order_prob
        discounted_count = max(self.counts[len(ngram)][ngram] - discount, 0)
        return (
            discounted_count + discount * self.followers[context] * lower_order_prob
        ) / self.mass[context]


def assert_scores_match(result_df, rows, is_held_out, order: int = 3) -> None:
    training_texts = [text for doc_id, text in rows if not is_held_out(doc_id)]
    model = KneserNey(training_texts, order)
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), END]
    )
    total = counts.total()
    scored_rows = sorted(result_df.collect(), key=lambda row: str(row.doc_id))
    assert len(scored_rows) == len(rows)
    for row, (doc_id, text) in zip(
        scored_rows, sorted(rows, key=lambda row: str(row[0]))
    ):
        tokens = [*split_lowercase_words(text), END]
        assert row[:5] == (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        unigram_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        score = sum(math.log10(model.probability(ngram)) for ngram in model.grams(text))
        assert row[5:] == pytest.approx(
            (unigram_score, score, 10 ** (-score / len(tokens))), rel=1e-9
        )


def test_reference_probabilities_sum_to_one_for_each_context():
    model = KneserNey(["a b c a b d", "b c", ""], 3)
    for context in [(START, START), ("a", "b"), ("d", "b"), ("x", "y")]:
        assert sum(
            model.probability((*context, word)) for word in [*"abcd", END, "unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "order, partitions, receivers", [(2, 1, 100), (3, 7, 4), (4, 3, 100)]
)
def test_scores_match_reference_for_edge_case_long_and_duplicate_rows(
    spark, monkeypatch, order, partitions, receivers
):
    monkeypatch.setattr(blocks, "TERMS_PER_SHARD", 3000)
    monkeypatch.setattr(blocks, "MOST_RECEIVERS", receivers)
    near_duplicates = [
        replace_random_words(prose("shared", 100), seed, 5) for seed in range(20)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *near_duplicates,
                prose(1, 30_000),
                *(prose(seed, seed) for seed in range(60)),
            ]
        )
    )
    rows += [rows[4], rows[15], (None, "no id")]
    docs_df = with_placeholder_columns(
        documents(spark, rows, partitions), "score", "held_out", "block", "words"
    )
    result_df = score_documents(docs_df, F.col("doc_id") % 3 == 0, order)
    assert_scores_match(
        result_df, rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0, order
    )


@pytest.mark.parametrize(
    "texts, held_out", [([], False), ([None, ""], False), (["a b", None], True)]
)
def test_handles_empty_training_or_scoring_data(spark, texts, held_out):
    rows = list(enumerate(texts))
    assert_scores_match(
        score_documents(documents(spark, rows), F.lit(held_out)),
        rows,
        lambda _: held_out,
    )


def test_fluent_held_out_text_scores_higher_than_shuffled(spark):
    rows = [
        (0, "the cat sat on the mat"),
        (1, "mat the on sat cat the"),
        *[(2, "The cat sat on the rug")] * 3,
    ]
    scored_df = score_documents(documents(spark, rows), F.col("doc_id") < 2)
    fluent, shuffled = scored_df.filter("held_out").orderBy("doc_id").collect()
    assert (
        fluent.base_score == pytest.approx(shuffled.base_score)
        and fluent.score > shuffled.score + 3
    )


def test_sample_scores_match_reference(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in table_rows(sample_dir, "documents")]
    assert_scores_match(
        queries.language_model_scores(spark, sample_dir),
        rows,
        lambda doc_id: get_fold(doc_id, 7) == 2,
    )
