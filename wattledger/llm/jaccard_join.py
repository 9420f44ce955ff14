"""An exact Jaccard self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, VLDB 2021).

Similar documents are partitioned into groups of bounded size, and each group stores the union of its members' shingles,
here called tokens. A document cannot share more tokens with a member than with the union, so that overlap gives an
upper bound on its similarity to every member. Exact similarities are computed only when the bound meets the threshold.
Candidate group pairs come from prefix filtering on the rarest tokens, so a widely quoted passage adds no candidates.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    flatten_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    sort_hashes,
)
from wattledger.llm.blocks import (
    Block,
    map_blocks,
    plan_shuffle_fanout,
    aggregate_totals,
    build_word_blocks,
)
from wattledger.llm.crowds import build_clique_forests, with_cliques
from wattledger.llm.inputs import deduplicate_by_id
from wattledger.llm.links import FOREST_SCHEMA, SpanningForest, merge_forests
from wattledger.operators.joins import lookup_join
from wattledger.scratch import materialize, workspace

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
GROUP_SIZE = 256

_MAX_GROUP_TOKENS = 2**20
_COLUMN_CHUNK_SIZE = 8192
_SET_SCHEMA = (
    "doc_id bigint, twins bigint, n_shingles bigint, n_shared bigint, family bigint, centrality bigint, "
    "tokens array<bigint>"
)
_MATRIX_SCHEMA = (
    "group bigint, clique bigint, smallest bigint, largest bigint, as_larger array<bigint>, as_smaller array<bigint>, "
    "content array<binary>"
)


class Group(NamedTuple):
    """A row of the matrix: the member documents, the union of their ``tokens``, and a bitmap over it per member."""

    doc_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    tokens: np.ndarray
    cells: np.ndarray


def cluster_near_duplicates(
    docs: DataFrame,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    group_size: int = GROUP_SIZE,
    count_links: bool = True,
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (the minimum id in its cluster) and ``n_links``.

    Two documents are linked when their shingle sets, with A-Z lower-cased, have a Jaccard similarity of at least
    ``min_percent``. Clusters are the connected components of these links. A text shorter than a shingle counts as one
    shingle; a null or blank text has none and is never linked. Shingles are compared by 64-bit hashes. Rows with a null
    ``doc_id`` are dropped, duplicate ids keep only the row with the greatest text, and extra columns are ignored.

    If ``count_links`` is false, ``n_links`` is omitted. The clusters are the same, but pairwise comparisons can be
    skipped within a large set of near-duplicates that are more similar to their original than to each other.
    """
    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id", "text"
    )
    with workspace(docs.sparkSession, "matrix") as store:
        with workspace(docs.sparkSession, "shingles") as temp_store:
            blocks = temp_store(build_word_blocks(texts, "doc_id"))
            frequencies = temp_store(
                aggregate_totals(
                    blocks,
                    [],
                    partial(_build_frequency_requests, shingle_words),
                    plan_shuffle_fanout(blocks),
                )
            )
            token_sets = store(
                map_blocks(
                    blocks,
                    [frequencies],
                    partial(_build_token_sets, shingle_words, min_percent),
                    _SET_SCHEMA,
                )
            )

        # Documents with the same `twins` hash have the same size and shared tokens, so they link to the same documents.
        # Compare only one representative per hash.
        first_aggs = [
            F.first(name).alias(name)
            for name in token_sets.drop("doc_id", "twins").columns
        ]
        representatives = token_sets.dropna(subset="twins").groupBy("twins")
        representatives = store(
            representatives.agg(
                F.min("doc_id").alias("node"), F.count("*").alias("copies"), *first_aggs
            )
        )
        representatives = store(
            with_cliques(representatives, min_percent, group_size, count_links, store)
        )
        matrix = store(
            _build_token_group_matrix(representatives, min_percent, group_size)
        )
        verified_forests = _meetings(matrix, min_percent).mapInArrow(
            partial(_verify_candidate_groups, min_percent), FOREST_SCHEMA
        )
        forests = verified_forests.union(build_clique_forests(representatives))
        clusters = representatives.select("twins", "node", "copies").join(
            merge_forests(forests, store), "node", "left"
        )

        copies_linked_sql = (
            f"{100 + min_percent} * n_shared >= {2 * min_percent} * n_shingles"
        )
        clustered = lookup_join(
            token_sets.drop("tokens"), clusters, "twins"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            f"coalesce(component_id, IF({copies_linked_sql}, node, doc_id)) AS component_id",
            f"coalesce(n_links, 0) + IF({copies_linked_sql}, copies - 1, 0) AS n_links",
        )
        singletons = token_sets.filter("twins IS NULL").select(
            "doc_id", "n_shingles", "doc_id", F.lit(0)
        )
        result = clustered.union(singletons)
        return materialize(result if count_links else result.drop("n_links"), "classes")


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the row with the minimum id in each cluster from :func:`cluster_near_duplicates`, with all its columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicates = cluster_near_duplicates(docs, min_percent, count_links=False).filter(
        "doc_id <> component_id"
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _hash_shingles(block: Block, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's distinct (shingle hash, document index) pairs, sorted by hash and then by index."""
    counts = np.where(
        block.lengths >= shingle_words,
        block.lengths - shingle_words + 1,
        block.lengths > 0,
    )
    starts = concat_ranges(lengths_to_offsets(block.lengths)[:-1], counts)
    doc_indices = lengths_to_segment_ids(counts).astype(np.int32)
    words = block.vocabulary[block.terms]
    lengths = block.lengths[doc_indices]
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_words):
        hashes = np.where(
            offset < lengths,
            hashes * GOLDEN_RATIO_64 + words.take(starts + offset, mode="clip"),
            hashes,
        )
    hashes, order = sort_hashes(mix64(hashes))
    doc_indices = doc_indices[order]
    is_first = run_start_mask(hashes) | run_start_mask(doc_indices)
    return hashes[is_first], doc_indices[is_first]


def _build_frequency_requests(
    shingle_words: int, block: Block
) -> tuple[np.ndarray, list[np.ndarray]]:
    hashes, _ = _hash_shingles(block, shingle_words)
    run_starts = np.flatnonzero(run_start_mask(hashes))
    return hashes[run_starts], [np.diff(run_starts, append=len(hashes))]


def _build_token_sets(
    shingle_words: int, min_percent: int, block: Block, answer: np.ndarray | None
) -> pa.Table:
    """Return each document's set size and, if it shares enough tokens with others, its shared tokens, rarest first.

    ``family`` is a blocking key: the minimum token among those whose document frequency is close to the document's
    median. Near-duplicates mostly agree on it, because edits (rarer) and boilerplate (more frequent) are excluded.
    ``centrality`` is the number of tokens in or above that frequency range minus the number below it, so it is highest
    for the unedited text.
    """
    hashes, doc_indices = _hash_shingles(block, shingle_words)
    doc_freq = (
        np.zeros(0, np.int64)
        if answer is None
        else answer[1][np.cumsum(run_start_mask(hashes)) - 1]
    )
    sizes, n_shared = (
        np.bincount(indices, minlength=len(block.lengths))
        for indices in (doc_indices, doc_indices[doc_freq > 1])
    )
    is_candidate = (100 * n_shared >= min_percent * sizes) & (n_shared > 0)

    shared_indices = np.flatnonzero((doc_freq > 1) & is_candidate[doc_indices])
    shared_indices = shared_indices[
        np.lexsort((doc_freq[shared_indices], doc_indices[shared_indices]))
    ]
    hashes, doc_freq, offsets = (
        hashes[shared_indices],
        doc_freq[shared_indices],
        lengths_to_offsets(n_shared * is_candidate),
    )
    starts = offsets[:-1][is_candidate]
    counts = n_shared[is_candidate]
    median_freq = np.repeat(doc_freq[starts + counts // 2], counts)
    near_median_hashes = np.where(
        (2 * doc_freq >= median_freq) & (doc_freq <= 2 * median_freq),
        hashes,
        np.iinfo(np.uint64).max,
    )
    fingerprints, blocking_keys, n_frequent = np.zeros((3, len(sizes)), np.uint64)
    n_frequent[is_candidate] = np.add.reduceat(
        2 * doc_freq >= median_freq, starts, dtype=np.uint64
    )
    fingerprints[is_candidate] = np.add.reduceat(hashes, starts) + mix64(
        sizes[is_candidate].view(np.uint64)
    )
    blocking_keys[is_candidate] = np.minimum.reduceat(near_median_hashes, starts)
    return pa.table(
        {
            "doc_id": block.documents.field("doc_id"),
            "twins": pa.array(fingerprints.view(np.int64), mask=~is_candidate),
            "n_shingles": sizes,
            "n_shared": n_shared,
            "family": blocking_keys.view(np.int64),
            "centrality": 2 * n_frequent.view(np.int64) - sizes,
            "tokens": to_list_array(offsets, hashes.view(np.int64)),
        }
    )


def _build_token_group_matrix(
    representatives: DataFrame, min_percent: int, group_size: int
) -> DataFrame:
    """Build one row per group, hash-partitioning any clique or family with too many members or tokens for one group."""

    def build_group_row(members: pa.Table) -> pa.Table:
        sizes, (n_shared, tokens) = members[
            "n_shingles"
        ].to_numpy(), flatten_list_array(members["tokens"])
        union, columns = np.unique(tokens, return_inverse=True)
        bitmaps = np.zeros((len(members), (len(union) + 7) // 8), np.uint8)
        np.add.at(
            bitmaps,
            (lengths_to_segment_ids(n_shared), columns >> 3),
            (1 << (columns & 7)).astype(np.uint8),
        )
        # Prefix filter: in two linked sets, the rest of the required overlap must follow their rarest common token.
        # The overlap must cover a larger fraction of the smaller set, so its prefix is shorter.
        suffix_lengths = np.repeat(n_shared, n_shared) - concat_ranges(0, n_shared)
        set_sizes = np.repeat(sizes, n_shared)
        probe_prefix = np.unique(
            tokens[100 * suffix_lengths >= min_percent * set_sizes]
        )
        index_prefix = np.unique(
            tokens[(100 + min_percent) * suffix_lengths >= 2 * min_percent * set_sizes]
        )
        group = Group(
            members["node"].to_numpy(),
            sizes,
            members["copies"].to_numpy(),
            union,
            bitmaps,
        )
        return pa.table(
            {
                "group": members["group"][:1],
                "clique": members["clique"][:1],
                "smallest": [sizes.min()],
                "largest": [sizes.max()],
                "as_larger": to_list_array([0, len(probe_prefix)], probe_prefix),
                "as_smaller": to_list_array([0, len(index_prefix)], index_prefix),
                "content": [[field.tobytes() for field in group]],
            }
        )

    representatives = representatives.withColumn(
        "family", F.nvl2("clique", F.xxhash64("clique"), "family")
    )
    n_splits = F.ceil(
        F.greatest(F.count("*") / group_size, F.sum("n_shared") / _MAX_GROUP_TOKENS)
    )
    oversized = (
        representatives.groupBy("family")
        .agg(n_splits.alias("parts"))
        .filter("parts > 1")
    )
    group_id = F.xxhash64("family", F.pmod(F.xxhash64("node"), "parts"))
    members = lookup_join(representatives, oversized, "family", "left").withColumn(
        "group", group_id
    )
    return members.groupBy("group").applyInArrow(build_group_row, _MATRIX_SCHEMA)


def _meetings(matrix: DataFrame, min_percent: int) -> DataFrame:
    """Return the contents of group pairs that pass the prefix and length filters; ``other`` is null for a self-pair.

    Each token is looked up once among the groups without a clique and once in each other clique, so no clique is joined
    with itself.
    """
    larger, smaller = (
        matrix.select(
            F.explode(prefix_column).alias("token"),
            "group",
            "clique",
            "smallest",
            "largest",
        )
        for prefix_column in ("as_larger", "as_smaller")
    )
    cliques = smaller.selectExpr("token", "clique AS target").dropna().distinct()
    cross_clique_probes = lookup_join(larger, cliques, "token").filter(
        "NOT clique <=> target"
    )
    probes = larger.unionByName(cross_clique_probes, allowMissingColumns=True).alias(
        "larger"
    )
    pairs = (
        probes.join(
            smaller.alias("smaller"),
            F.expr("larger.token = smaller.token AND target <=> smaller.clique"),
        )
        .filter(
            f"smaller.smallest <= larger.largest AND 100 * smaller.largest >= {min_percent} * larger.smallest"
        )
        .selectExpr(
            "least(larger.group, smaller.group) AS low",
            "greatest(larger.group, smaller.group) AS high",
        )
        .distinct()
    )
    return (
        pairs.join(matrix.selectExpr("group AS low", "content AS own"), "low")
        .join(matrix.selectExpr("group AS high", "content AS other"), "high")
        .selectExpr("own", "IF(low = high, NULL, other) AS other")
    )


def _read_group(content: list[bytes]) -> Group:
    doc_ids, sizes, copies, tokens = (
        np.frombuffer(buffer, np.int64) for buffer in content[:-1]
    )
    return Group(
        doc_ids,
        sizes,
        copies,
        tokens,
        np.frombuffer(content[-1], np.uint8).reshape(len(doc_ids), -1),
    )


def _unpack_bit_columns(
    bitmaps: np.ndarray, columns: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the selected bitmap columns as float arrays, in chunks of bounded size."""
    for chunk in np.split(
        columns, range(_COLUMN_CHUNK_SIZE, len(columns), _COLUMN_CHUNK_SIZE)
    ):
        yield (
            bitmaps.take(chunk >> 3, axis=1) >> (chunk & 7).astype(np.uint8) & 1
        ).astype(np.float32)


def find_similar_pairs(
    queries: Group, group: Group, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of similar pairs, first pruning queries that overlap the group's token union too little."""
    _, query_columns, group_columns = np.intersect1d(
        queries.tokens, group.tokens, assume_unique=True, return_indices=True
    )
    max_overlap = sum(
        bits.sum(axis=1).astype(np.int64)
        for bits in _unpack_bit_columns(queries.cells, query_columns)
    )
    min_union = queries.sizes + np.maximum(group.sizes.min() - max_overlap, 0)
    candidates = np.flatnonzero(100 * max_overlap >= min_percent * min_union)
    if not len(candidates):
        return candidates, candidates
    chunks = zip(
        _unpack_bit_columns(queries.cells[candidates], query_columns),
        _unpack_bit_columns(group.cells, group_columns),
    )
    overlap = sum(
        (query_bits @ group_bits.T).astype(np.int64)
        for query_bits, group_bits in chunks
    )
    left, right = np.nonzero(
        100 * overlap
        >= min_percent * (queries.sizes[candidates, None] + group.sizes - overlap)
    )
    return candidates[left], right


def _verify_candidate_groups(
    min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forest_tables = []
        for query_content, other_content in zip(
            batch["own"].to_pylist(), batch["other"].to_pylist()
        ):
            queries = _read_group(query_content)
            group = _read_group(other_content or query_content)
            left, right = find_similar_pairs(queries, group, min_percent)
            forest = SpanningForest(
                np.append(queries.doc_ids, group.doc_ids),
                np.append(queries.copies, group.copies),
            )
            if other_content:
                forest.link(left, right + len(queries.doc_ids))
            else:
                forest.link(left[left < right], right[left < right])
            forest_tables.append(forest.rows())
        yield from pa.concat_tables(forest_tables).combine_chunks().to_batches()
