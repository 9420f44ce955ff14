"""Score documents with an interpolated Kneser-Ney language model represented as a weighted backoff automaton.

Each history seen in training is a state. Its arcs are the words observed after it, and its failure arc leads to the
next shorter history and carries the backoff weight. N-grams are not pruned, so the full automaton is as large as the
corpus and is never materialized on one node. Each block of documents receives the counts for only the states and arcs
its texts can reach, builds that sub-automaton, and traverses it in a single left-to-right pass.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize_hashes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from wattledger.llm.blocks import (
    Block,
    map_blocks,
    plan_shuffle_fanout,
    aggregate_totals,
    build_word_blocks,
)
from wattledger.scratch import materialize, workspace

# Hashes of two reserved tokens that cannot occur in text: BOS, which pads the initial history, and EOS.
_BOUNDARY_MARKERS = mix64(np.array([1, 2], np.uint64))
_LANE_TOKENS = 128
_ROOT_STATE = 0

_SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


class NgramStats(NamedTuple):
    """Statistics for one n-gram order: total count, distinct n-grams, and how many have a count of 1 and of 2."""

    mass: int
    seen: int
    once: int
    twice: int

    @property
    def discount(self) -> float:
        """Ney's discount estimate, smoothed to stay strictly between 0 and 1 even on very small corpora."""
        return (self.once + 1) / (self.once + 2 * self.twice + 2)


class NgramIndex(NamedTuple):
    """A block's distinct n-grams of one order, sorted by key, with indices of their prefix, suffix and last word."""

    keys: np.ndarray
    history: np.ndarray
    shortened: np.ndarray
    word: np.ndarray


class Automaton(NamedTuple):
    """Arcs sorted by ``state * words + word`` with log10 weights and target states, plus one failure arc per state."""

    words: int
    start: int
    arcs: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray


def score_documents(docs: DataFrame, held_out: Column, order: int = 3) -> DataFrame:
    """Train a model of the given ``order`` (2 or more) on the rows that are not ``held_out``, then score every row.

    Tokens are the ASCII-lowercased words plus one EOS token; a null or empty text has only EOS. ``score`` is the log10
    probability of the whole text and ``perplexity`` is derived from it. Out-of-vocabulary words are treated as a single
    rare word. ``base_score`` is the log10 probability under an add-one unigram model, and ``n_known`` counts the tokens
    seen in training. Duplicate rows and null ids are trained on and scored like any other row, a null ``held_out`` is
    treated as false, and other columns are ignored.
    """
    if order < 2:
        raise ValueError("A backoff model needs an order of 2 or more.")
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "text",
    )
    with workspace(docs.sparkSession, "ngrams") as store:
        blocks = store(build_word_blocks(texts, "doc_id", "held_out"))
        fanout = plan_shuffle_fanout(blocks)
        responses = []
        ngram_stats = []
        for length in range(order, 0, -1):
            responses.insert(
                0,
                store(
                    aggregate_totals(
                        blocks,
                        responses[:1],
                        partial(_request_ngram_counts, order, length),
                        fanout,
                    )
                ),
            )
            totals = (
                responses[0]
                .agg(
                    *[F.coalesce(F.sum(name), F.lit(0)) for name in NgramStats._fields]
                )
                .first()
            )
            ngram_stats.insert(0, NgramStats(*totals))
        scores = materialize(
            map_blocks(
                blocks, responses, partial(_score_block, ngram_stats), _SCORE_SCHEMA
            ),
            "scores",
        )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _index_ngrams(
    block: Block, order: int, max_length: int
) -> tuple[list[NgramIndex], list[np.ndarray]]:
    """Index the block's n-grams up to ``max_length`` and return, per order, the n-gram id ending at each token."""
    vocabulary = np.concatenate([block.vocabulary, _BOUNDARY_MARKERS])
    first_indices, codes = factorize_hashes(vocabulary)
    offsets = lengths_to_offsets(block.lengths + order)
    stream = np.full(offsets[-1], codes[-2])
    stream[concat_ranges(offsets[:-1] + order - 1, block.lengths)] = codes[block.terms]
    stream[offsets[1:] - 1] = codes[-1]
    is_token = stream != codes[-2]

    root = np.full(len(first_indices), _ROOT_STATE, np.int32)
    ngrams = [
        NgramIndex(
            vocabulary[first_indices],
            root,
            root,
            np.arange(len(first_indices), dtype=np.int32),
        )
    ]
    ngram_ids = stream
    token_ngram_ids = [stream[is_token]]
    keys = word_keys = ngrams[0].keys.take(stream)
    while len(ngrams) < max_length:
        history_ids = np.roll(ngram_ids, 1)
        keys = mix64(np.roll(keys, 1) * GOLDEN_RATIO_64 + word_keys)
        first_indices, codes = factorize_hashes(keys)
        ngrams.append(
            NgramIndex(
                keys[first_indices],
                history_ids[first_indices],
                ngram_ids[first_indices],
                stream[first_indices],
            )
        )
        ngram_ids = codes
        token_ngram_ids.append(ngram_ids[is_token])
    return ngrams, token_ngram_ids


def _request_ngram_counts(
    order: int, length: int, block: Block, above: np.ndarray | None = None
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the request for corpus-wide counts of the block's n-grams of ``length``.

    ``above`` is the response for the next higher order. Highest-order n-grams use raw occurrence counts. A lower-order
    n-gram uses its continuation count (distinct n-grams that end in it) and, as a history, the number and total count
    of the n-grams that extend it. Each higher-order n-gram is reported only by its owner block.
    """
    ngrams, token_ngram_ids = _index_ngrams(block, order, min(length + 1, order))
    count = partial(np.bincount, minlength=len(ngrams[length - 1].keys))
    amounts = []
    if length < order:
        is_owned = (above[0] == 1) & (above[1] > 0)
        histories = ngrams[length].history[is_owned]
        amounts += [
            count(ngrams[length].shortened[is_owned]),
            count(histories),
            count(histories, above[1][is_owned]),
        ]
    if length in (1, order):
        is_training = np.repeat(
            ~block.documents.field("held_out").to_numpy(zero_copy_only=False),
            block.lengths + 1,
        )
        amounts.append(count(token_ngram_ids[length - 1][is_training]))
    return ngrams[length - 1].keys, amounts


def _build_automaton(
    ngrams: Sequence[NgramIndex],
    answers: Sequence[np.ndarray],
    censuses: Sequence[NgramStats],
    first_ngram: int,
    end: int,
) -> Automaton:
    """Build the sub-automaton a block can reach. ``first_ngram`` is the longest n-gram at a text's first token."""
    order = len(ngrams)
    vocab_size = len(ngrams[0].word)
    state_offsets = lengths_to_offsets(
        [1, *[len(index.word) for index in ngrams]]
    ).tolist()
    start = state_offsets[order - 1] + int(ngrams[-1].history[first_ngram])
    # The root has an arc for every word, including out-of-vocabulary ones, so backoff always terminates.
    has_arc = [
        np.ones(vocab_size, bool),
        *[response[1] > 0 for response in answers[1:]],
    ]
    arc_offsets = lengths_to_offsets([mask.sum() for mask in has_arc])
    model = Automaton(
        vocab_size,
        start,
        *[
            np.empty(arc_offsets[-1], dtype)
            for dtype in (np.int64, np.float64, np.int32)
        ],
        failure_weights=np.empty(state_offsets[order]),
        failure_targets=np.full(state_offsets[order], _ROOT_STATE, np.int32),
    )

    def add_arcs(length: int, index: NgramIndex, probability: np.ndarray) -> None:
        ngram_ids = np.flatnonzero(has_arc[length - 1])
        span = slice(*arc_offsets[length - 1 : length + 1])
        model.arcs[span] = (
            index.history[ngram_ids] + np.int64(state_offsets[length - 1])
        ) * vocab_size + index.word[ngram_ids]
        ngram_ids = ngram_ids[np.argsort(model.arcs[span])]
        model.arcs[span].sort()
        np.log10(probability[ngram_ids], out=model.weights[span])
        next_states = (
            ngram_ids + state_offsets[length]
            if length < order
            else index.shortened[ngram_ids] + state_offsets[length - 1]
        )
        model.targets[span] = np.where(index.word[ngram_ids] == end, start, next_states)

    probability = np.array([1 / (censuses[0].seen + 1)])
    n_successors = np.array([censuses[0].seen])
    history_totals = np.array([censuses[0].mass])
    for length, (index, response, stats) in enumerate(
        zip(ngrams, answers, censuses), start=1
    ):
        backoff_weights = np.where(
            history_totals > 0,
            stats.discount * n_successors / np.maximum(history_totals, 1),
            1,
        )
        model.failure_weights[state_offsets[length - 1] : state_offsets[length]] = (
            np.log10(backoff_weights)
        )
        probability = backoff_weights[index.history] * probability[index.shortened]
        probability += (
            np.maximum(response[1] - stats.discount, 0)
            / np.maximum(history_totals, 1)[index.history]
        )
        add_arcs(length, index, probability)
        if length < order:
            states = slice(*state_offsets[length : length + 2])
            model.failure_targets[states] = index.shortened + state_offsets[length - 1]
            n_successors = response[2]
            history_totals = response[3]
    return model


def score_tokens(model: Automaton, tokens: np.ndarray, context_size: int) -> np.ndarray:
    """Return each token's log10 probability by traversing the automaton, backing off when no arc matches.

    A state depends only on the last ``context_size`` tokens, so the stream is split into vectorized lanes, each of
    which first reads that many preceding tokens. Wrapping around is safe because the stream ends with EOS, which leads
    to the start state.
    """
    lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
    states = np.full(len(lane_starts), model.start)
    scores = np.zeros((context_size + _LANE_TOKENS, len(lane_starts)))
    for step, score in enumerate(scores, start=-context_size):
        words = tokens.take(lane_starts + step, mode="wrap")
        pending = np.arange(len(lane_starts))
        while len(pending):
            # Sort the lookup keys so that arcs are accessed in memory order, for cache locality.
            pending = pending[
                np.argsort(states[pending] * model.words + words[pending])
            ]
            lookup_keys = states[pending] * model.words + words[pending]
            arcs = np.searchsorted(model.arcs, lookup_keys, side="right") - 1
            has_arc = model.arcs[arcs] == lookup_keys
            matched = pending[has_arc]
            arcs = arcs[has_arc]
            pending = pending[~has_arc]
            score[matched] += model.weights[arcs]
            states[matched] = model.targets[arcs]
            score[pending] += model.failure_weights[states[pending]]
            states[pending] = model.failure_targets[states[pending]]
    return scores[context_size:].T.ravel()[: len(tokens)]


def _score_block(
    censuses: Sequence[NgramStats], block: Block, *answers: np.ndarray
) -> pa.Table:
    order = len(censuses)
    train_tokens = censuses[-1].mass
    ngrams, token_ngram_ids = _index_ngrams(block, order, order)
    # Release the keys and the higher-order n-gram ids to free memory for the automaton.
    ngrams, tokens, first_ngram = (
        [index._replace(keys=None) for index in ngrams],
        token_ngram_ids[0],
        token_ngram_ids[-1][0],
    )
    token_ngram_ids.clear()
    model = _build_automaton(ngrams, answers, censuses, first_ngram, end=tokens[-1])
    sum_per_doc = partial(
        np.add.reduceat, indices=lengths_to_offsets(block.lengths + 1)[:-1]
    )
    occurrences = answers[0][-1]
    unigram_log_probs = np.log10(
        (occurrences + 1) / (train_tokens + censuses[0].seen + 1)
    )
    return pa.table(
        {
            "doc_id": block.documents.field("doc_id"),
            "held_out": block.documents.field("held_out"),
            "n_tokens": block.lengths + 1,
            "n_known": sum_per_doc((occurrences > 0)[tokens], dtype=np.int64),
            "train_tokens": np.full(len(block.lengths), train_tokens),
            "base_score": sum_per_doc(unigram_log_probs[tokens]),
            "score": sum_per_doc(score_tokens(model, tokens, order - 1)),
        }
    )
