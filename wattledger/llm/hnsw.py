"""Per-shard hierarchical navigable small-world (HNSW) index (Malkov and Yashunin, 2018) over unit vectors.

Nodes are numbered in random order, and each layer holds a prefix of them, ``DEGREE`` times as many as the layer above.
A layer is a matrix with one row of neighbours per node, padded with -1. Searches are vectorised over batches of queries.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from wattledger.llm.arrays import lengths_to_offsets, concat_ranges

DEGREE = 16

_MAX_DEGREE = 2 * DEGREE
_EF_CONSTRUCTION = 48
_WORKING_MEMORY_BYTES = 2**24
_EXPANSION_BATCH_SIZE = 2048


def batch_size(vectors: np.ndarray) -> int:
    """Return the query batch size that keeps the visited masks and gathered vectors within the memory budget."""
    return max(
        1,
        min(
            1024,
            _WORKING_MEMORY_BYTES
            // max(len(vectors), 2 * _MAX_DEGREE * vectors[0].nbytes),
        ),
    )


def _similarities(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    return np.where(
        nodes >= 0,
        (vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0],
        -np.inf,
    )


def _top_k(scores: np.ndarray, k: int, *arrays: np.ndarray) -> list[np.ndarray]:
    order = (
        np.argsort(-scores, axis=1, kind="stable")[:, :k]
        + np.arange(len(scores))[:, None] * scores.shape[1]
    )
    return [array.take(order) for array in (scores, *arrays)]


def search(
    vectors: np.ndarray,
    layers: Sequence[np.ndarray],
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``beam_width`` similarities and nodes: greedy descent, then beam search in the base layer."""
    nodes = np.zeros((len(queries), 1), np.int32)
    for links in layers:
        scores, nodes = _search_layer(
            vectors, links, queries, nodes, beam_width if links is layers[-1] else 1
        )
    return scores, nodes


def _search_layer(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    padding = ((0, 0), (0, beam_width - 1))
    scores = np.pad(
        _similarities(vectors, queries, entry_points), padding, constant_values=-np.inf
    )
    nodes = np.pad(entry_points, padding, constant_values=-1)
    in_frontier = nodes >= 0
    visited = np.zeros((len(queries), len(links) + 1), bool)
    visited[np.arange(len(queries)), entry_points[:, 0]] = True
    while len(active := np.flatnonzero(in_frontier.any(axis=1))):
        best = in_frontier[active].argmax(axis=1)
        in_frontier[active, best] = False
        neighbours = links[nodes[active, best]]
        neighbours[visited[active[:, None], neighbours]] = -1
        visited[active[:, None], neighbours] = True
        scores[active], nodes[active], in_frontier[active] = _top_k(
            np.hstack(
                [scores[active], _similarities(vectors, queries[active], neighbours)]
            ),
            beam_width,
            np.hstack([nodes[active], neighbours]),
            np.hstack([in_frontier[active], neighbours >= 0]),
        )
    return scores, nodes


def _select_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Select neighbours, preferring those closer to the node than to any already selected, to keep clusters connected."""
    scores, candidates = _top_k(
        _similarities(vectors, vectors[nodes], candidates), _EF_CONSTRUCTION, candidates
    )
    candidate_vectors = vectors.take(candidates, axis=0)
    is_nearer = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1) > scores[:, None, :]
    )
    pruned = candidates < 0
    for rank in range(candidates.shape[1] - 1):
        pruned[:, rank + 1 :] |= is_nearer[:, rank, rank + 1 :] & ~pruned[:, rank, None]
    return _top_k(scores - 4 * pruned, k, candidates)[1]


def build_index(vectors: np.ndarray) -> list[np.ndarray]:
    """Build the layers top-down. Each starts as a copy of the one above, and its other nodes are inserted in batches."""
    sizes = [len(vectors)]
    while sizes[0] > _MAX_DEGREE:
        sizes.insert(0, sizes[0] // DEGREE)
    layers = []
    upper_layer = np.full((1, _MAX_DEGREE), -1, np.int32)
    for size in sizes:
        layers.append(
            np.pad(
                upper_layer, ((0, size - len(upper_layer)), (0, 0)), constant_values=-1
            )
        )
        num_inserted = len(upper_layer)
        upper_layer = layers[-1]
        while num_inserted < size:
            new_nodes = np.arange(
                num_inserted,
                min(
                    size, num_inserted + min(num_inserted // 4 + 1, batch_size(vectors))
                ),
                dtype=np.int32,
            )
            _insert(vectors, layers, new_nodes)
            num_inserted += len(new_nodes)
    return layers


def _insert(
    vectors: np.ndarray, layers: list[np.ndarray], new_nodes: np.ndarray
) -> None:
    links = layers[-1]
    pairwise_scores = vectors[new_nodes] @ vectors[new_nodes].T
    # Earlier nodes in the same batch are also candidates, as they would be with sequential insertion.
    is_earlier = np.tri(len(new_nodes), k=-1, dtype=bool)
    peers = np.argpartition(
        np.where(is_earlier, -pairwise_scores, np.inf),
        min(DEGREE, len(new_nodes) - 1),
        axis=1,
    )[:, :DEGREE]
    peers = np.where(
        np.take_along_axis(is_earlier, peers, axis=1), new_nodes[peers], -1
    )
    neighbours = _select_neighbours(
        vectors,
        new_nodes,
        np.hstack(
            [search(vectors, layers, vectors[new_nodes], _EF_CONSTRUCTION)[1], peers]
        ),
        DEGREE,
    )
    links[new_nodes, :DEGREE] = neighbours

    # Add the reverse links, then prune the neighbours of any node that exceeds the maximum degree.
    sources = np.repeat(new_nodes, DEGREE)[neighbours.ravel() >= 0]
    targets = neighbours[neighbours >= 0]
    order = np.lexsort(
        (-np.einsum("ij,ij->i", vectors[sources], vectors[targets]), targets)
    )
    targets, counts = np.unique(targets, return_counts=True)
    reverse_links = np.full((len(targets), _MAX_DEGREE), -1, np.int32)
    reverse_links[np.arange(_MAX_DEGREE) < counts[:, None]] = sources[order][
        concat_ranges(0, counts) < _MAX_DEGREE
    ]
    merged = -np.sort(
        -np.hstack([links[targets], reverse_links[:, : counts.max()]]), axis=1
    )
    links[targets], exceeds_degree = (
        merged[:, :_MAX_DEGREE],
        merged[:, _MAX_DEGREE] >= 0,
    )
    for batch in np.split(
        np.flatnonzero(exceeds_degree),
        range(0, exceeds_degree.sum(), batch_size(vectors)),
    )[1:]:
        links[targets[batch]] = _select_neighbours(
            vectors, targets[batch], merged[batch], _MAX_DEGREE
        )


def range_search(
    vectors: np.ndarray,
    layers: Sequence[np.ndarray],
    queries: np.ndarray,
    threshold: float,
    beam_width: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield unique (query, node) pairs with a similarity of at least ``threshold``, in batches of bounded size.

    Starting from the beam search results, links are followed in both directions as long as nodes meet the threshold.
    This finds an entire cluster even when it is much larger than the beam width.
    """
    num_nodes, (nodes, slots) = len(vectors), np.nonzero(layers[-1] >= 0)
    targets = layers[-1][nodes, slots].astype(np.int64)
    sources, neighbours = np.divmod(
        np.sort(np.append(nodes * num_nodes + targets, targets * num_nodes + nodes)),
        num_nodes,
    )
    degrees = np.bincount(sources, minlength=num_nodes)
    offsets = lengths_to_offsets(degrees)
    for start in range(0, len(queries), batch_size(vectors)):
        batch = queries[start : start + batch_size(vectors)]
        scores, nodes = search(vectors, layers, batch, beam_width)
        pending = [
            np.nonzero(scores >= threshold)[0] * num_nodes + nodes[scores >= threshold]
        ]
        visited = np.zeros(len(batch) * num_nodes, bool)
        visited[pending[0]] = True
        while pending:
            pair_ids = pending.pop()
            if len(pair_ids) > _EXPANSION_BATCH_SIZE:
                pending.append(pair_ids[_EXPANSION_BATCH_SIZE:])
            query_indices, hits = np.divmod(pair_ids[:_EXPANSION_BATCH_SIZE], num_nodes)
            yield start + query_indices, hits
            pair_ids = (
                np.repeat(query_indices * num_nodes, degrees[hits])
                + neighbours[concat_ranges(offsets[hits], degrees[hits])]
            )
            pair_ids = np.unique(pair_ids[~visited[pair_ids]])
            visited[pair_ids] = True
            if len(
                matches := pair_ids[
                    np.einsum(
                        "ij,ij->i",
                        batch[pair_ids // num_nodes],
                        vectors[pair_ids % num_nodes],
                    )
                    >= threshold
                ]
            ):
                pending.append(matches)
