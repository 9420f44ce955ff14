"""Near-duplicate vector detection with one HNSW index per shard and a beam width tuned for recall.

Vectors are hash-partitioned into shards, so a large cluster is spread evenly. One task handles each pair of shards and
searches in both directions. It verifies matches in double precision and emits only link counts and a spanning forest.

Every vector is queried against every shard, so run time scales with vectors times shards. Disk usage does not: shard
pairs are scheduled round-robin, and only a few rounds are shuffled at a time.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wattledger.llm.arrays import (
    to_list_array,
    flatten_list_array,
    mix64,
    lengths_to_offsets,
)
from wattledger.llm.hnsw import build_index, range_search
from wattledger.llm.inputs import deduplicate_by_id, configure_session
from wattledger.llm.links import FOREST_SCHEMA, SpanningForest, merge_forests
from wattledger.operators.joins import lookup_join
from wattledger.scratch import Store, materialize, workspace

# The search runs in single precision, so its threshold is lowered by this margin.
_ROUNDING_TOLERANCE = 1e-4
_ROUNDS_PER_BATCH = 3

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


class SearchConfig(NamedTuple):
    """Similarity threshold, recall target and sharding settings.

    The beam width starts at ``first_beam`` and doubles until a shard's recall against brute force reaches
    ``min_recall``, both for ``audit_size`` real queries and for as many synthetic queries just within the threshold of a
    node. There are at least ``min_shards`` shards of about ``shard_size`` vectors each, and two shards must fit in one
    task's memory.
    """

    min_cosine: float = 0.95
    min_recall: float = 0.95
    first_beam: int = 8
    audit_size: int = 256
    shard_size: int = 50_000
    min_shards: int = 3


class Shard(NamedTuple):
    """The nodes of one HNSW graph, with their unit vectors in double and single precision."""

    ids: np.ndarray
    copies: np.ndarray
    exact: np.ndarray
    vectors: np.ndarray
    layers: list[np.ndarray]


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the minimum id in the connected component) and ``kept`` per ``vec_id``.

    Every link has a similarity of at least ``config.min_cosine``. An ``embedding`` that is null, empty or zero, or has a
    null or non-finite element, gets no links, and vectors of different dimensions never link. Identical vectors are
    indexed once and always link. Rows with a null id are dropped, only the greatest vector is kept for duplicate ids,
    and other columns are ignored.
    """
    # Floats are upcast only when computing cosines, which halves storage and shuffle size.
    element_type = (
        "float"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "double"
    )
    rows = embeddings.selectExpr(
        "CAST(vec_id AS bigint)", f"CAST(embedding AS array<{element_type}>) AS vector"
    )
    rows = deduplicate_by_id(rows, "vec_id", "vector")
    is_valid = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    )
    dedup_key = F.when(
        F.expr(is_valid), F.struct(F.xxhash64("vector"), F.hash("vector"))
    )
    with workspace(configure_session(embeddings.sparkSession), "graphs") as store:
        keyed = store(rows.withColumn("twins", dedup_key))
        unique_vectors = keyed.dropna(subset="twins").groupBy("twins")
        unique_vectors = store(
            unique_vectors.agg(
                F.min("vec_id").alias("node"),
                F.count("*").alias("copies"),
                F.first("vector").alias("vector"),
            )
        )
        forests = search_graphs(
            store(build_graphs(unique_vectors.drop("twins"), config)), config, store
        )
        components = unique_vectors.drop("vector").join(
            merge_forests(forests, store), "node", "left"
        )
        valid_rows = lookup_join(keyed.drop("vector"), components, "twins").selectExpr(
            "vec_id",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(component_id, node) AS component_id",
        )
        invalid_rows = keyed.filter("twins IS NULL").select(
            "vec_id", F.lit(0), "vec_id"
        )
        return materialize(
            valid_rows.union(invalid_rows).selectExpr(
                "*", "vec_id = component_id AS kept"
            ),
            "classes",
        )


def build_graphs(nodes: DataFrame, config: SearchConfig) -> DataFrame:
    """Index rows of ``node``, ``copies`` and ``vector``, returning each node with its shard, position and neighbours."""

    def index_shard(shard_nodes: pa.Table) -> pa.Table:
        shard_nodes = shard_nodes.drop("task").take(
            np.argsort(mix64(shard_nodes["node"].to_numpy().view(np.uint64)))
        )
        layers = build_index(_unit_vectors(shard_nodes).astype(np.float32))
        positions = np.concatenate(
            [np.arange(len(layer)) for layer in reversed(layers)]
        )
        links = np.vstack(layers[::-1])[np.argsort(positions, kind="stable")]
        adjacency_lists = to_list_array(
            np.arange(len(links) + 1) * links.shape[1], links.ravel()
        )
        shard_nodes = shard_nodes.append_column(
            "place", pa.array(np.arange(len(shard_nodes)))
        )
        return shard_nodes.append_column(
            "links",
            to_list_array(lengths_to_offsets(np.bincount(positions)), adjacency_lists),
        )

    nodes = nodes.withColumn("dimensions", F.size("vector"))
    num_shards = F.greatest(
        F.ceil(F.count("*") / config.shard_size), F.lit(config.min_shards)
    )
    shard_counts = nodes.groupBy("dimensions").agg(num_shards.alias("shards"))
    sharded = lookup_join(nodes, shard_counts, "dimensions").withColumn(
        "shard", F.pmod(F.xxhash64("node"), "shards")
    )
    schema = f"{', '.join(f'{name} {dtype}' for name, dtype in sharded.dtypes)}, place bigint, links array<array<int>>"
    num_tasks = shard_counts.agg(F.max("shards")).first()[0] or 1
    return _group_by_task_index(sharded, F.col("shard"), num_tasks).applyInArrow(
        index_shard, schema
    )


def search_graphs(graphs: DataFrame, config: SearchConfig, store: Store) -> DataFrame:
    """Return the link counts and spanning forest of each shard pair, with its maximum beam width and minimum recall."""

    def search_shard_pair(nodes: pa.Table) -> pa.Table:
        shard_ids = nodes["shard"].to_numpy()
        if nodes["partner"][0].as_py() not in shard_ids:
            return _with_recall_metrics(
                SpanningForest(shard_ids[:0], shard_ids[:0]), [(0, 1.0)]
            )
        return _link_shards(
            [
                _read_shard(nodes.filter(shard_ids == shard_id))
                for shard_id in np.unique(shard_ids)
            ],
            config,
        )

    num_shards = graphs.agg(F.max("shards")).first()[0] or 1
    parallelism = graphs.sparkSession.sparkContext.defaultParallelism
    rounds_per_batch = min(
        max(_ROUNDS_PER_BATCH, math.ceil(2 * parallelism / num_shards)), num_shards
    )
    forests = []
    for first_round in range(0, num_shards, rounds_per_batch):
        # Round t pairs the shards whose ids sum to t modulo the shard count, so each pair is processed exactly once.
        rounds = graphs.withColumn(
            "turn",
            F.explode(F.lit(list(range(first_round, first_round + rounds_per_batch)))),
        ).filter("turn < shards")
        paired = rounds.withColumn(
            "partner", F.pmod(F.col("turn") - F.col("shard"), "shards")
        )
        task_index = (F.col("turn") - first_round) * num_shards + F.least(
            "shard", "partner"
        )
        pairs = _group_by_task_index(paired, task_index, rounds_per_batch * num_shards)
        forests.append(
            store(
                pairs.applyInArrow(
                    search_shard_pair, f"{FOREST_SCHEMA}, beam bigint, recall double"
                )
            )
        )
    return reduce(DataFrame.union, forests)


def _group_by_task_index(
    df: DataFrame, task_index: Column, num_tasks: int
) -> GroupedData:
    """Group by an index below ``num_tasks``. Groups are few and expensive, so partition by id to avoid hash collisions."""
    return (
        df.withColumn("task", task_index.cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "dimensions")
    )


def _unit_vectors(nodes: pa.Table) -> np.ndarray:
    vectors = (
        flatten_list_array(nodes["vector"])[1]
        .reshape(len(nodes), -1)
        .astype(np.float64)
    )
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _read_shard(nodes: pa.Table) -> Shard:
    nodes = nodes.sort_by("place")
    vectors = _unit_vectors(nodes)
    links = nodes["links"].combine_chunks()
    layer_counts = links.value_lengths().to_numpy()
    adjacency = flatten_list_array(links.flatten())[1].reshape(layer_counts.sum(), -1)
    offsets = lengths_to_offsets(layer_counts)[:-1]
    layers = [
        adjacency[offsets[layer_counts > level] + level]
        for level in reversed(range(layer_counts[0]))
    ]
    return Shard(
        nodes["node"].to_numpy(),
        nodes["copies"].to_numpy(),
        vectors,
        vectors.astype(np.float32),
        layers,
    )


def tune_beam_width(
    shard: Shard, queries: np.ndarray, config: SearchConfig
) -> tuple[int, float]:
    """Double the beam width until recall against brute force meets the target, and return the width and its recall."""
    rng = np.random.default_rng(len(shard.ids))
    sampled_queries = queries[rng.integers(len(queries), size=config.audit_size)]
    anchors = shard.vectors[rng.integers(len(shard.ids), size=config.audit_size)]
    noise = rng.standard_normal(anchors.shape, np.float32)
    noise -= anchors * (noise * anchors).sum(axis=1, keepdims=True)
    noise *= math.sqrt(1 - config.min_cosine**2) / np.maximum(
        np.linalg.norm(noise, axis=1, keepdims=True), 1e-6
    )
    probes = np.vstack([sampled_queries, config.min_cosine * anchors + noise])
    ground_truth = np.stack(
        [
            shard.vectors @ probe >= config.min_cosine - _ROUNDING_TOLERANCE / 2
            for probe in probes
        ]
    )

    beam_width = config.first_beam
    while True:
        missed = ground_truth.copy()
        for query_indices, hits in _find_similar_pairs(
            shard, probes, config, beam_width
        ):
            missed[query_indices, hits] = False
        recall = 1 - max(
            missed.reshape(2, -1).sum(axis=1)
            / np.maximum(ground_truth.reshape(2, -1).sum(axis=1), 1)
        )
        if recall >= config.min_recall or beam_width >= len(shard.ids):
            return beam_width, recall
        beam_width *= 2


def _find_similar_pairs(
    shard: Shard, queries: np.ndarray, config: SearchConfig, beam_width: int
) -> Pairs:
    """Return batches of similar pairs. A shard-wide beam uses a full scan, so even a disconnected graph reaches full recall."""
    threshold = config.min_cosine - _ROUNDING_TOLERANCE
    if beam_width < len(shard.ids):
        return range_search(shard.vectors, shard.layers, queries, threshold, beam_width)
    hits = (np.flatnonzero(shard.vectors @ query >= threshold) for query in queries)
    return (
        (np.full(len(query_hits), query_index), query_hits)
        for query_index, query_hits in enumerate(hits)
    )


def _link_shards(shards: list[Shard], config: SearchConfig) -> pa.Table:
    """Link similar nodes across two shards, or within a single shard."""
    left_shard = shards[0]
    right_shard = shards[-1]
    metrics = []

    def find_verified_pairs(query_shard: Shard, index_shard: Shard) -> Pairs:
        metrics.append(tune_beam_width(index_shard, query_shard.vectors, config))
        for query_indices, hits in _find_similar_pairs(
            index_shard, query_shard.vectors, config, metrics[-1][0]
        ):
            is_link = (
                np.einsum(
                    "ij,ij->i",
                    query_shard.exact[query_indices],
                    index_shard.exact[hits],
                )
                >= config.min_cosine
            )
            yield query_indices[is_link], hits[is_link]

    forest = SpanningForest(
        np.concatenate([shard.ids for shard in shards]),
        np.concatenate([shard.copies for shard in shards]),
    )
    right_offset = 0 if left_shard is right_shard else len(left_shard.ids)
    has_match = np.zeros(len(left_shard.ids), bool)
    for left, right in find_verified_pairs(left_shard, right_shard):
        is_new = left < right + right_offset
        forest.link(left[is_new], right[is_new] + right_offset)
        has_match[left[is_new]] = True
    # The reverse search only adds links for nodes with no forward match, so no link is counted twice.
    for right, left in find_verified_pairs(right_shard, left_shard):
        is_new = (left < right + right_offset) & ~has_match[left]
        forest.link(left[is_new], right[is_new] + right_offset)
    return _with_recall_metrics(forest, metrics)


def _with_recall_metrics(
    forest: SpanningForest, metrics: list[tuple[int, float]]
) -> pa.Table:
    rows, (beam_widths, recalls) = forest.rows(), zip(*metrics)
    rows = rows.append_column("beam", pa.array(np.full(len(rows), max(beam_widths))))
    return rows.append_column(
        "recall", pa.array(np.full(len(rows), float(min(recalls))))
    )
