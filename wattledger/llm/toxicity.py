"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a linear model over the text features and the probabilities of all preceding categories. Training
uses out-of-fold predictions for those probabilities, so they are as uncertain as they will be on unseen text and later
classifiers don't rely on them too heavily.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.arrays import lengths_to_segment_ids
from wattledger.llm.ftrl import (
    SparseRows,
    TrainingConfig,
    fit,
    hash_features,
    labelled_sample,
    sigmoid,
)
from wattledger.llm.inputs import assign_fold
from wattledger.llm.slices import deserialize_slices, sum_slices
from wattledger.llm.words import hash_spans, chunk_batches, chunk_slices, split_words
from wattledger.scratch import cached

MAX_TOXICITY = 0.5
CHAIN_TRAINING_CONFIG = TrainingConfig(
    max_examples=25_000, epochs=2, alpha=3.0, beta=0.3, l1=0.05
)

# Keywords used to derive weak category labels when the labels only say whether a text is toxic.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "despicable",
        "disgusting",
        "pathetic",
        "repulsive",
        "useless",
        "worthless",
    ),
    "dehumanising": (
        "filth",
        "garbage",
        "parasite",
        "scum",
        "subhuman",
        "trash",
        "vermin",
    ),
}

_IS_SEPARATOR = np.array(
    [byte < 0x80 and not chr(byte).isalnum() for byte in range(256)]
)
_STEM_BYTES = (5, 7)
_PRIOR_WORDS = 50
_PRIOR_EXAMPLES = 10

# Each feature vector starts with a bias term, a toxicity evidence score, and one probability slot per category.
_BIAS, _EVIDENCE, _FIRST_CATEGORY = range(3)


class ToxicityChain(NamedTuple):
    """A trained classifier chain. ``tables`` holds the term log-odds ratios and one row of weights per category."""

    categories: tuple[str, ...]
    bits: int
    tables: Broadcast

    def probabilities(self, text: Column | str) -> Column:
        """Return a struct of per-category probabilities for the full text. Null text is treated as empty."""

        @F.arrow_udf(", ".join(f"`{name}` double" for name in self.categories))
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._follow(texts[chunk]) for chunk in chunk_slices(texts)]
            )

        # Mark the UDF nondeterministic so that the optimizer doesn't duplicate the call across expressions.
        return toxicity.asNondeterministic()(text)

    def _follow(self, texts: pa.Array) -> pa.StructArray:
        ratios, weights = self.tables.value
        terms = _vectorize_terms(texts, self.bits, len(self.categories))
        rows = _scale_by_log_odds(terms, ratios[terms.features])
        scores = [
            _set_chain_feature(rows, stage, sigmoid(rows.dot(coefs)))
            for stage, coefs in enumerate(weights)
        ]
        return pa.StructArray.from_arrays(scores, self.categories)


def train_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = (*SEED_WORDS, "toxic"),
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
    n_folds: int = 3,
    bits: int = 18,
    config: TrainingConfig = CHAIN_TRAINING_CONFIG,
) -> ToxicityChain:
    """Train one classifier per category, in order, on at most ``config.max_examples`` documents.

    The last category is the overall target. ``labels`` has ``doc_id``, a 0/1 column for the target, and optionally one
    for each other category. A category without a column is weakly labelled as positive for toxic texts that contain
    one of its ``seed_words``. Null labels are skipped for their category, rows without an id or target are ignored, and
    duplicate ids count once. With no training examples, every probability is 0.5.
    """
    sc = docs.sparkSession.sparkContext
    target = categories[-1]
    provided_cols = [
        F.col(name).cast("double") for name in categories if name in labels.columns
    ]
    label_cols = [
        F.col(name) if name in labels.columns else _weak_label(target, seed_words[name])
        for name in categories
    ]
    columns = (
        "text",
        assign_fold(n_folds).alias("fold"),
        F.array(*label_cols).alias("labels"),
    )
    with (
        labelled_sample(
            docs, labels.select("doc_id", *provided_cols).dropna(subset=target), config
        ) as sample,
        cached(sample.select(*columns)) as examples,
    ):
        ratios = _log_odds_ratios(examples, n_folds, bits, len(categories))
        broadcasts, weights = [sc.broadcast(ratios)], []
        for name in categories:
            # The first model trains on all examples; each of the others holds out one fold.
            n_models = 1 if name == target else 1 + n_folds
            build_examples = partial(
                _build_chain_examples,
                bits=bits,
                models=n_models,
                shared=tuple(broadcasts),
            )
            model_weights = fit(examples, build_examples, n_models, 1 << bits, config)
            weights.append(model_weights[0])
            broadcasts.append(sc.broadcast(model_weights[1:]))
        for broadcast in broadcasts:
            broadcast.destroy()
    return ToxicityChain(
        tuple(categories), bits, sc.broadcast((ratios[-1], np.stack(weights)))
    )


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = MAX_TOXICITY
) -> DataFrame:
    """Return ``doc_id``, ``flagged`` (overall score above ``threshold``) and ``<category>_score`` for each row.

    Duplicate rows and null ids are scored like any other row, and extra columns are ignored. Requires no shuffle.
    """
    scored = docs.select("doc_id", chain.probabilities("text").alias("scores"))
    flagged = F.col("scores")[chain.categories[-1]] > threshold
    scores = [F.col("scores")[name].alias(f"{name}_score") for name in chain.categories]
    return scored.select("doc_id", flagged.alias("flagged"), *scores)


def filter_by_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = MAX_TOXICITY
) -> DataFrame:
    """Keep rows whose overall toxicity score is at most ``threshold``, preserving all columns."""
    return docs.filter(chain.probabilities("text")[chain.categories[-1]] <= threshold)


def _weak_label(target: str, seed_words: Sequence[str]) -> Column:
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"\P{L}+")
    return (
        (F.col(target) == 1) & F.arrays_overlap(words, F.lit(list(seed_words)))
    ).cast("double")


def _vectorize_terms(texts: pa.Array, bits: int, n_categories: int) -> SparseRows:
    """Return square-root term frequencies of lowercased words and their prefixes, which approximate stems."""
    words = split_words(pc.utf8_lower(texts), lambda data: _IS_SEPARATOR[data])
    row_ids = lengths_to_segment_ids(words.counts)
    terms = [(row_ids, words.hashes())]
    for size in _STEM_BYTES:
        is_longer = words.ends - words.starts > size
        terms.append(
            (
                row_ids[is_longer],
                ~hash_spans(
                    words.data, words.starts[is_longer], words.starts[is_longer] + size
                ),
            )
        )
    counts = hash_features(
        len(texts), terms, bits, dense=_FIRST_CATEGORY + n_categories
    )
    lengths = np.repeat(
        (words.counts + _PRIOR_WORDS).astype(np.float32), np.diff(counts.offsets)
    )
    return counts._replace(values=np.sqrt(counts.values / lengths))


def _read_labels(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["labels"]
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(batch), -1)
        .T
    )


def _log_odds_ratios(
    examples: DataFrame, n_folds: int, bits: int, n_categories: int
) -> np.ndarray:
    """Compute each term's log-odds ratio for the target: one row per held-out fold, then one over all examples."""
    shape = (n_folds, 2, 1 << bits)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(shape, np.float32)
        for batch in chunk_batches(batches):
            terms = _vectorize_terms(batch["text"], bits, n_categories)
            group = 2 * batch["fold"].to_numpy() + (_read_labels(batch)[-1] == 1)
            np.add.at(
                counts.ravel(),
                np.repeat(group << bits, np.diff(terms.offsets)) | terms.features,
                np.float32(1),
            )
        return counts

    def log_odds(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        toxic_rate = (toxic[_BIAS] + 1) / (toxic[_BIAS] + clean[_BIAS] + 2)
        return np.log1p(toxic / (_PRIOR_EXAMPLES * toxic_rate)) - np.log1p(
            clean / (_PRIOR_EXAMPLES * (1 - toxic_rate))
        )

    slices = sum_slices(examples, count_terms, 1 << bits)
    counts = deserialize_slices(slices) if slices else np.zeros(shape, np.float32)
    ratios = np.stack(
        [log_odds(*(counts.sum(axis=0) - held_out)) for held_out in [*counts, 0]]
    )
    ratios[:, : _FIRST_CATEGORY + n_categories] = 0
    return ratios


def _scale_by_log_odds(terms: SparseRows, ratios: np.ndarray) -> SparseRows:
    """Scale terms by their log-odds ratios (Wang and Manning, 2012), so that common words don't outweigh a few slurs.

    The evidence feature sums the strongly toxic terms, so rare ones contribute before their weights are learned.
    """
    values = terms.values * ratios
    row_starts = terms.offsets[:-1]
    evidence = np.add.reduceat(values * np.maximum(ratios - 1, 0) ** 2, row_starts)
    values[row_starts + _BIAS], values[row_starts + _EVIDENCE] = 1, np.log1p(evidence)
    return terms._replace(values=values)


def _set_chain_feature(
    rows: SparseRows, stage: int, probabilities: np.ndarray
) -> np.ndarray:
    rows.values[rows.offsets[:-1] + _FIRST_CATEGORY + stage] = probabilities
    return probabilities


def _build_chain_examples(
    batch: pa.RecordBatch, bits: int, models: int, shared: Sequence[Broadcast]
) -> tuple[SparseRows, np.ndarray]:
    """Build training examples for the next chain stage from the log-odds ratios and earlier stages' fold models."""
    ratios, *previous_stages = (broadcast.value for broadcast in shared)
    folds = batch["fold"].to_numpy()
    labels = _read_labels(batch)
    terms = _vectorize_terms(batch["text"], bits, len(labels))
    fold_features = np.repeat(folds << bits, np.diff(terms.offsets)) | terms.features
    rows = _scale_by_log_odds(terms, ratios.ravel()[fold_features])
    for stage, fold_weights in enumerate(previous_stages):
        _set_chain_feature(
            rows,
            stage,
            sigmoid(rows._replace(features=fold_features).dot(fold_weights.ravel())),
        )
    is_held_out = folds == np.arange(-1, models - 1)[:, None]
    return rows, np.where(is_held_out, np.nan, labels[len(previous_stages)])
