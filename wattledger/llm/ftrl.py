"""Sparse logistic regression with FTRL-Proximal (McMahan et al., KDD 2013), trained in parallel across shards.

In each epoch, every shard streams its examples through the optimiser, starting from the broadcast state, and tasks then
sum the shard updates. Only the new state is collected to the driver, and its size is fixed by the number of features.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.arrays import factorize, run_start_mask
from wattledger.llm.inputs import configure_session
from wattledger.llm.slices import serialize_slices, deserialize_slices, sum_slices
from wattledger.llm.words import chunk_batches
from wattledger.scratch import cached, workspace

_MINI_BATCH_SIZE = 16


class TrainingConfig(NamedTuple):
    """Training settings and optimiser hyperparameters, the latter named as in the paper.

    Training uses at most ``max_examples`` labelled documents, chosen by lowest id hash. They are partitioned across
    ``shards`` tasks, which process each batch ``passes`` times in each of the ``epochs``.
    """

    max_examples: int = 40_000
    shards: int = 6
    epochs: int = 4
    passes: int = 2
    alpha: float = 8.0
    beta: float = 4.0
    l1: float = 0.01
    l2: float = 0.0


class SparseRows(NamedTuple):
    """CSR sparse matrix: row ``i`` is ``offsets[i]:offsets[i + 1]`` of the other two arrays, and is never empty."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector."""
        return np.add.reduceat(
            weights[self.features] * self.values, self.offsets[:-1], dtype=np.float64
        )

    def part(self, start: int, stop: int) -> "SparseRows":
        """Return the rows in the range ``[start, stop)``."""
        offsets = self.offsets[start : stop + 1]
        entries = slice(offsets[0], offsets[-1])
        return SparseRows(
            offsets - offsets[0], self.features[entries], self.values[entries]
        )


# Converts a batch of examples to feature vectors and per-model labels: 0, 1, or NaN to skip the example.
ExampleReader = Callable[[pa.RecordBatch], tuple[SparseRows, np.ndarray]]


def hash_features(
    row_count: int,
    terms: Sequence[tuple[np.ndarray, np.ndarray]],
    bits: int,
    dense: int,
) -> SparseRows:
    """Build term count vectors of ``2 ** bits`` features from ``(row, term hash)`` array pairs.

    The first ``dense`` features are reserved, e.g. for a bias. No term hashes to them, and they are 1 in every row.
    """
    key_arrays = [(np.arange(row_count)[:, None] << bits | np.arange(dense)).ravel()]
    key_arrays += [
        rows << bits | np.maximum((hashes >> (64 - bits)).view(np.int64), dense)
        for rows, hashes in terms
    ]
    keys = np.concatenate(key_arrays)
    keys.sort()
    run_starts = np.flatnonzero(run_start_mask(keys))
    counts = np.diff(run_starts, append=len(keys)).astype(np.float32)
    keys = keys[run_starts]
    offsets = np.searchsorted(keys, np.arange(row_count + 1) << bits)
    return SparseRows(offsets, keys & ((1 << bits) - 1), counts)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@contextmanager
def labelled_sample(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> Iterator[DataFrame]:
    """Yield ``doc_id``, ``text`` and the label columns of at most ``max_examples`` documents, one partition per shard.

    Duplicate ids are resolved by taking the maximum text and the maximum of each label.
    """
    label_columns = [name for name in labels.columns if name != "doc_id"]
    id_hash = F.xxhash64("doc_id")
    with workspace(configure_session(docs.sparkSession), "examples") as store:
        doc_labels = labels.groupBy("doc_id").agg(
            *[F.max(name).alias(name) for name in label_columns]
        )
        doc_labels = store(
            doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        # Pre-filter to twice the required fraction of the hash range, so the top-k skips nearly all other rows.
        fraction = (2 * training.max_examples + 100) / max(doc_labels.count(), 1)
        sampled_labels = (
            doc_labels.filter(id_hash / 2.0**64 + 0.5 <= fraction)
            .orderBy(id_hash, "doc_id")
            .limit(training.max_examples)
        )
        examples = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        shards = examples.repartitionById(
            training.shards, F.pmod(id_hash, F.lit(training.shards)).cast("int")
        )
        sorted_shards = shards.sortWithinPartitions(id_hash, "doc_id", F.desc("text"))
        with cached(
            sorted_shards.mapInArrow(_deduplicate_sorted_batches, sorted_shards.schema)
        ) as sample:
            yield sample


def _deduplicate_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    last_id = None
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        if (is_first := run_start_mask(ids) & (ids != last_id)).any():
            yield batch.filter(is_first)
        last_id = ids[-1]


def fit(
    sample: DataFrame,
    read: ExampleReader,
    models: int,
    num_features: int,
    training: TrainingConfig,
) -> np.ndarray:
    """Train several models on the same vectors and return one weight row per model, all zero if the sample is empty."""
    state = serialize_slices(np.zeros((2, models, num_features), np.float32))
    for _ in range(training.epochs):
        shared = sample.sparkSession.sparkContext.broadcast(state)
        train_fn = partial(_train_shard, shared, read, training)
        merge_fn = partial(_merge_shard_updates, shared, training)
        state = sum_slices(sample, train_fn, num_features, merge_fn) or state
        shared.destroy()
    return np.hstack(
        [
            _compute_weights(*deserialize_slices([state_slice]), training)
            for state_slice in state
        ]
    )


def _train_shard(
    shared: Broadcast,
    read: ExampleReader,
    training: TrainingConfig,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Train on one shard and return the deltas of ``z``, ``n`` and the curvature of the objective."""
    initial_state = deserialize_slices(shared.value)
    state = initial_state.copy()
    for batch in batches:
        for rows, labels in [
            read(chunk) for chunk in chunk_batches([batch])
        ] * training.passes:
            for start in range(0, labels.shape[1], _MINI_BATCH_SIZE):
                stop = start + _MINI_BATCH_SIZE
                _update_state(
                    state, rows.part(start, stop), labels[:, start:stop], training
                )
    return np.stack(
        [
            *(state - initial_state),
            _curvature(state[1], training) - _curvature(initial_state[1], training),
        ]
    )


def _update_state(
    state: np.ndarray, rows: SparseRows, labels: np.ndarray, training: TrainingConfig
) -> None:
    """Update each model's ``z`` (adjusted gradient sum) and ``n`` (sum of squared gradients) from one mini-batch."""
    active_features, local_indices = factorize(rows.features)
    rows, lengths = rows._replace(features=local_indices.astype(np.int64)), np.diff(
        rows.offsets
    )
    for all_z, all_n, targets in zip(*state, labels):
        z = all_z[active_features]
        n = all_n[active_features]
        weights = _compute_weights(z, n, training)
        errors = np.where(np.isnan(targets), 0, sigmoid(rows.dot(weights)) - targets)
        gradient = np.bincount(
            rows.features, rows.values * np.repeat(errors, lengths)
        ).astype(np.float32)
        all_n[active_features] = new_n = n + gradient**2
        all_z[active_features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / training.alpha * weights
        )


def _curvature(n: np.ndarray, training: TrainingConfig) -> np.ndarray:
    return (training.beta + np.sqrt(n)) / training.alpha + training.l2


def _compute_weights(
    z: np.ndarray, n: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Return the closed-form FTRL weights, which minimise the cumulative linearised loss plus regularisation."""
    return (np.clip(z, -training.l1, training.l1) - z) / _curvature(n, training)


def _merge_shard_updates(
    shared: Broadcast, training: TrainingConfig, number: int, added: np.ndarray
) -> np.ndarray:
    """Apply the summed shard deltas to one state slice, so that its weights minimise the combined objective.

    A feature seen by one shard keeps that shard's full update; a common one gets a weighted mean of the shards' weights.
    """
    initial_state = deserialize_slices([shared.value[number]])
    (z, n), curvature = (
        initial_state + added[:2],
        _curvature(initial_state[1], training) + added[2],
    )
    clipped_z = np.clip(z, -training.l1, training.l1)
    return np.stack(
        [clipped_z + (z - clipped_z) * _curvature(n, training) / curvature, n]
    )
