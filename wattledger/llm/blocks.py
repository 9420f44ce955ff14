"""Corpus-wide aggregation over high-cardinality keys (about one per word), such as n-grams, shingles and chunks.

Shuffling one row per word would move several times the size of the corpus. Instead, texts are stored once as blocks of
dictionary-encoded terms. Each block pre-aggregates its keys and sends them, sorted and compressed, to the shards that
own their hash ranges, and each shard responds with the totals in request order. A block emits each key at most once
and the shards split the hash range evenly, so frequent words or passages do not cause skew.

The numbers of blocks and shards both grow with the corpus, so the message count would grow quadratically while each
message shrank to a single key. Fan-out is therefore capped at ``MOST_RECEIVERS`` per sender. Additional shards are
reached through relays, each of which aggregates one key range for a subset of senders and forwards it in subranges.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.arrays import (
    factorize_hashes,
    factorize,
    to_list_array,
    flatten_list_array,
    lengths_to_offsets,
    run_start_mask,
)
from wattledger.llm.inputs import configure_session
from wattledger.llm.words import split_words

TERMS_PER_SHARD = 600_000
MOST_RECEIVERS = 2048

_REQUEST_SCHEMA = "block bigint, shard bigint, keys binary, amounts binary"
_BLOCK_SCHEMA = "block bigint, n_terms bigint, lengths array<bigint>, vocabulary binary, terms binary"
_RESPONSE_SCHEMA = "block bigint, shard bigint, totals binary, mass bigint, seen bigint, once bigint, twice bigint"


def pack(rows: np.ndarray | Sequence[np.ndarray]) -> bytes:
    """Compress rows of integers, grouping bytes by significance (byte shuffle) so that small values compress well."""
    planes = (
        np.ascontiguousarray(rows, "<i8")
        .view(np.uint8)
        .reshape(len(rows), -1, 8)
        .transpose(0, 2, 1)
    )
    return bytes([len(rows)]) + zstandard.compress(np.ascontiguousarray(planes), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress rows serialized by :func:`pack`."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], 8, -1
    )
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8")[:, :, 0]


class Block(NamedTuple):
    """Consecutive documents. ``terms`` indexes ``vocabulary``; document ``i`` has the next ``lengths[i]`` terms."""

    number: int
    documents: pa.StructArray
    lengths: np.ndarray
    vocabulary: np.ndarray
    terms: np.ndarray


# Processes one block, given the responses to its earlier requests.
BlockTask = Callable[..., pa.Table]

# Takes the same arguments and returns the block's distinct keys in ascending order and the matching rows of amounts.
RequestBuilder = Callable[..., tuple[np.ndarray, Sequence[np.ndarray]]]

# Splits a batch of documents into per-document metadata, per-document term counts and the hashes of all terms.
Splitter = Callable[[pa.RecordBatch], tuple[pa.StructArray, np.ndarray, np.ndarray]]

# Reduces the columns of amounts to one per key, given each column's key index.
Combiner = Callable[[np.ndarray, np.ndarray], list[np.ndarray]]


def build_term_blocks(
    docs: DataFrame, split: Splitter, document_type: str
) -> DataFrame:
    """Dictionary-encode the terms of all texts into one row per batch. Materialize the result before using it."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, batch in enumerate(
            batches, start=TaskContext.get().partitionId() << 32
        ):
            documents, counts, hashes = split(batch)
            vocabulary, term_ids = factorize(hashes)
            # Assign small ids to frequent terms for better compression.
            frequency_order = np.argsort(-np.bincount(term_ids), kind="stable")
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "n_terms": [len(term_ids) + len(batch)],
                    "lengths": to_list_array([0, len(batch)], counts),
                    "vocabulary": [vocabulary[frequency_order].tobytes()],
                    "terms": [pack([np.argsort(frequency_order)[term_ids]])],
                    "documents": to_list_array([0, len(batch)], documents),
                }
            )
        # Otherwise Arrow retains its hash table memory while the worker runs the more memory-intensive stages.
        pa.default_memory_pool().release_unused()

    configure_session(docs.sparkSession)
    return docs.mapInArrow(
        encode_batches, f"{_BLOCK_SCHEMA}, documents array<{document_type}>"
    )


def build_word_blocks(docs: DataFrame, *metadata_cols: str) -> DataFrame:
    """Run :func:`build_term_blocks` on ASCII-lowercased words, keeping ``metadata_cols`` in ``documents``."""

    def split(batch: pa.RecordBatch) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
        words = split_words(pc.ascii_lower(batch["text"]))
        return (
            pa.StructArray.from_arrays(
                batch.select(metadata_cols).columns, metadata_cols
            ),
            words.counts,
            words.hashes(),
        )

    return build_term_blocks(
        docs.select(*metadata_cols, "text"),
        split,
        docs.select(*metadata_cols).schema.simpleString(),
    )


def sums(places: np.ndarray, amounts: np.ndarray) -> list[np.ndarray]:
    """A ``Combiner`` that sums each row of amounts by key."""
    return [np.bincount(places, amount).astype(np.int64) for amount in amounts]


def least(places: np.ndarray, amounts: np.ndarray) -> list[np.ndarray]:
    """A ``Combiner`` that keeps the lexicographically smallest column for each key."""
    order = np.lexsort((*amounts[::-1], places))
    return list(amounts[:, order[run_start_mask(places[order])]])


def plan_shuffle_fanout(blocks: DataFrame) -> list[int]:
    """Return the fan-out of each shuffle hop, targeting one shard per core, or more if needed to fit in memory."""
    n_terms = blocks.agg(F.sum("n_terms")).first()[0] or 0
    n_shards = max(
        n_terms // TERMS_PER_SHARD + 1,
        blocks.sparkSession.sparkContext.defaultParallelism,
    )
    n_hops = max(math.ceil(math.log(n_shards, MOST_RECEIVERS)), 1)
    return [math.ceil(n_shards ** (1 / n_hops))] * n_hops


def map_blocks(
    blocks: DataFrame, responses: Sequence[DataFrame], task: BlockTask, schema: str
) -> DataFrame:
    """Run ``task`` on every block, passing the block and one response from each :func:`aggregate_totals` result.

    A response has one column per requested key. Its first row is an ownership flag, set to 1 in exactly one of the
    blocks that requested the key, and the other rows are the totals. It is None if the block requested no keys.
    """

    def run_without_responses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from task(_read_block(batch.slice(row, 1))).to_batches()

    def run_with_responses(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        unpacked = [
            _unpack_responses(
                block_responses.filter(pc.equal(block_responses["topic"], topic))
            )
            for topic in range(n_topics)
        ]
        return task(_read_block(block), *unpacked)

    if not (n_topics := len(responses)):
        return blocks.mapInArrow(run_without_responses, schema)
    tagged = [
        df.select("block", F.lit(topic).alias("topic"), "shard", "totals")
        for topic, df in enumerate(responses)
    ]
    responses_by_block = reduce(DataFrame.union, tagged).groupBy("block")
    return (
        blocks.groupBy("block")
        .cogroup(responses_by_block)
        .applyInArrow(run_with_responses, schema)
    )


def _read_block(row: pa.Table | pa.RecordBatch) -> Block:
    return Block(
        number=row["block"][0].as_py(),
        documents=row["documents"][0].values,
        lengths=flatten_list_array(row["lengths"])[1],
        vocabulary=np.frombuffer(row["vocabulary"][0].as_py(), np.uint64),
        terms=unpack(row["terms"][0].as_py())[0].astype(np.int32),
    )


def aggregate_totals(
    blocks: DataFrame,
    responses: Sequence[DataFrame],
    request_builder: RequestBuilder,
    fanout: Sequence[int],
    combine: Combiner = sums,
) -> DataFrame:
    """Compute the corpus-wide totals each block requests. Materialize them before passing them to :func:`map_blocks`.

    Summed over all rows, ``mass`` is the grand total of the first amount, and ``seen``, ``once`` and ``twice`` count
    the keys whose total for that amount is greater than 0, exactly 1 and exactly 2, respectively.
    """

    def emit_requests(block: Block, *block_responses: np.ndarray) -> pa.Table:
        return _build_requests(
            block.number, *request_builder(block, *block_responses), fanout[0]
        )

    return _route_requests(
        map_blocks(blocks, responses, emit_requests, _REQUEST_SCHEMA),
        combine,
        fanout[0],
        fanout[1:],
    )


def _route_requests(
    requests: DataFrame,
    combine: Combiner,
    n_ranges: int,
    remaining_fanout: Sequence[int],
) -> DataFrame:
    """Return responses to requests split into ``n_ranges`` hash ranges. The next hop treats each relay as a block."""
    if not remaining_fanout:
        return requests.groupBy("shard").applyInArrow(
            lambda group: _build_responses(group, combine), _RESPONSE_SCHEMA
        )

    def forward_requests(group: pa.Table) -> pa.Table:
        keys, totals, *_ = _combine_requests(group, combine)
        return _build_requests(
            group["relay"][0].as_py(), keys, totals, n_ranges * remaining_fanout[0]
        )

    def relay_responses(group: pa.Table, next_hop_responses: pa.Table) -> pa.Table:
        return _build_responses(group, combine, next_hop_responses)

    relays_per_range = math.prod(remaining_fanout)
    relayed = requests.withColumn(
        "relay",
        F.col("shard") * relays_per_range
        + F.pmod(F.xxhash64("block"), F.lit(relays_per_range)),
    )
    forwarded = relayed.groupBy("relay").applyInArrow(forward_requests, _REQUEST_SCHEMA)
    responses = _route_requests(
        forwarded, combine, n_ranges * remaining_fanout[0], remaining_fanout[1:]
    )
    return (
        relayed.groupBy("relay")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(relay_responses, _RESPONSE_SCHEMA)
    )


def _build_requests(
    sender_id: int, keys: np.ndarray, amounts: Sequence[np.ndarray], n_ranges: int
) -> pa.Table:
    shard_ids = ((keys >> 32) * n_ranges >> 32).view(np.int64)
    starts = np.flatnonzero(run_start_mask(shard_ids))
    spans = [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(keys)])
    ]
    deltas = np.diff(keys.view(np.int64), prepend=0)
    deltas[starts] = keys.view(np.int64)[starts]
    return pa.table(
        {
            "block": np.full(len(starts), sender_id),
            "shard": shard_ids[starts],
            "keys": pa.array([pack([deltas[span]]) for span in spans], pa.binary()),
            "amounts": pa.array(
                [pack([amount[span] for amount in amounts]) for span in spans],
                pa.binary(),
            ),
        }
    )


def _combine_requests(
    requests: pa.Table, combine: Combiner
) -> tuple[np.ndarray, list, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their totals, first-occurrence indices, inverse indices and request offsets."""
    key_arrays = [
        np.cumsum(unpack(deltas)[0]) for deltas in requests["keys"].to_pylist()
    ]
    requested_keys = np.concatenate(key_arrays).view(np.uint64)
    first_indices, key_ids = factorize_hashes(requested_keys)
    amounts = np.hstack([unpack(packed) for packed in requests["amounts"].to_pylist()])
    return (
        requested_keys[first_indices],
        combine(key_ids, amounts),
        first_indices,
        key_ids,
        lengths_to_offsets([len(keys) for keys in key_arrays]),
    )


def _build_responses(
    requests: pa.Table, combine: Combiner, next_hop_responses: pa.Table | None = None
) -> pa.Table:
    """Build one response per request, from local totals for a shard or from the next hop's responses for a relay."""
    requests = requests.sort_by("block")
    _, local_totals, first_indices, key_ids, offsets = _combine_requests(
        requests, combine
    )
    is_owner, *totals = (
        (1, *local_totals)
        if next_hop_responses is None
        else _unpack_responses(next_hop_responses)
    )
    is_first = np.zeros(len(key_ids), np.int64)
    is_first[first_indices] = is_owner
    responses = np.stack([is_first, *[total[key_ids] for total in totals]])
    owned_totals = responses[1] * is_first
    stats = {
        "mass": owned_totals,
        "seen": owned_totals > 0,
        "once": owned_totals == 1,
        "twice": owned_totals == 2,
    }
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "totals": [
                pack(responses[:, start:stop])
                for start, stop in zip(offsets, offsets[1:])
            ],
        }
        | {
            name: np.add.reduceat(values, offsets[:-1], dtype=np.int64)
            for name, values in stats.items()
        }
    )


def _unpack_responses(responses: pa.Table) -> np.ndarray | None:
    parts = responses.sort_by("shard")["totals"].to_pylist()
    return np.hstack([unpack(part) for part in parts]) if parts else None
