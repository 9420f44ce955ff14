"""Document quality scoring by logistic regression over hashed word n-grams, trained with FTRL."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_segment_ids
from wattledger.llm.ftrl import (
    SparseRows,
    TrainingConfig,
    fit,
    hash_features,
    labelled_sample,
    sigmoid,
)
from wattledger.llm.words import chunk_slices, split_words

MIN_QUALITY = 0.3

# Character class per byte: "A" for uppercase, "a" for lowercase and non-ASCII, "0" for digits, else the byte itself.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
(
    _BYTE_CLASSES[0x30:0x3A],
    _BYTE_CLASSES[0x41:0x5B],
    _BYTE_CLASSES[0x61:0x7B],
    _BYTE_CLASSES[0x80:],
) = b"0Aaa"

# Smoothing term added to the word count when normalizing, so that very short texts cannot get a confident score.
_PRIOR_WORDS = 10


def vectorize_ngrams(texts: pa.Array, order: int, bits: int) -> SparseRows:
    """Encode each text as a bias term followed by the square roots of its word n-gram frequencies, for n <= ``order``.

    Every word also adds a word-shape feature: the character classes of its first and last byte, and whether it repeats
    the previous word. This lets the model generalize to unseen words.
    """
    words = split_words(texts)
    hashes = words.hashes()
    row_ids = lengths_to_segment_ids(words.counts)
    shapes = (
        _BYTE_CLASSES[words.data[words.starts]] << 16
        | _BYTE_CLASSES[words.data[words.ends - 1]] << 8
    )
    shapes[1:] |= (row_ids[1:] == row_ids[:-1]) & (hashes[1:] == hashes[:-1])
    terms = [(row_ids, mix64(shapes)), (row_ids, hashes)]
    ngrams = hashes
    for offset in range(1, order):
        ngrams = mix64(ngrams[:-1] * GOLDEN_RATIO_64 + hashes[offset:])
        in_same_text = row_ids[offset:] == row_ids[:-offset]
        terms.append((row_ids[offset:][in_same_text], ngrams[in_same_text]))
    counts = hash_features(len(texts), terms, bits, dense=1)
    lengths = np.repeat(
        (words.counts + _PRIOR_WORDS).astype(np.float32), np.diff(counts.offsets)
    )
    values = np.sqrt(counts.values / lengths)
    values[counts.offsets[:-1]] = 1
    return counts._replace(values=values)


class QualityModel(NamedTuple):
    """A trained classifier: ``2 ** bits`` weights for n-grams of up to ``order`` words."""

    weights: Broadcast
    order: int
    bits: int

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null and empty texts use only the bias term."""

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            feature_chunks = (
                vectorize_ngrams(texts[chunk], self.order, self.bits)
                for chunk in chunk_slices(texts)
            )
            return pa.array(
                sigmoid(
                    np.concatenate(
                        [
                            features.dot(self.weights.value)
                            for features in feature_chunks
                        ]
                    )
                )
            )

        # Mark the UDF nondeterministic so that the optimiser never duplicates the call across expressions.
        return predict_quality.asNondeterministic()(text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    order: int = 2,
    bits: int = 20,
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from ``text``, on at most ``config.max_examples`` documents.

    Null labels and ids are ignored, and a duplicate id counts once. With no training examples, every score is 0.5.
    """

    def featurize_batch(batch: pa.RecordBatch) -> tuple[SparseRows, np.ndarray]:
        return (
            vectorize_ngrams(batch["text"], order, bits),
            batch["quality"].to_numpy()[None],
        )

    valid_labels = labels.select("doc_id", F.col("quality").cast("double")).dropna()
    with labelled_sample(docs, valid_labels, config) as sample:
        weights = fit(sample, featurize_batch, 1, 1 << bits, config)[0]
    return QualityModel(docs.sparkSession.sparkContext.broadcast(weights), order, bits)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = MIN_QUALITY
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) in one pass without a shuffle.

    Every row is scored, including duplicates and rows with null ids; extra columns are ignored.
    """
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = MIN_QUALITY
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all their columns."""
    return docs.filter(model.score("text") >= threshold)
