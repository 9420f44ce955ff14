"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.operators.joins import lookup_join
from wattledger.scratch import materialize


def star_edges(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build edges ``(a, b)`` connecting all ``node`` values that share the same ``keys``.

    Each node is linked to the minimum node in its group, so a group of n produces n - 1 edges rather than all pairs.
    """
    hubs = (
        nodes.groupBy(*keys)
        .agg(F.min("node").alias("b"), F.max("node").alias("last"))
        .filter("b <> last")
    )
    return (
        lookup_join(nodes, hubs, list(keys))
        .filter("node <> b")
        .select(F.col("node").alias("a"), "b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` on an edge ``(a, b)`` with its ``component``, identified by a representative node.

    Each iteration maps every node to the node with the lowest hash among itself and its neighbours, then drops
    self-loops. This removes a constant fraction of the nodes regardless of topology, so even long chains converge in
    O(log n) iterations, each over fewer edges. All steps are aggregations and lookups, which tolerate skew from
    high-degree nodes.
    """
    edges = materialize(_normalize_edges(edges), "edges")
    mappings = []
    while not edges.isEmpty():
        mappings.append(
            materialize(_choose_representatives(edges, seed=len(mappings)), "moves")
        )
        edges = materialize(
            _normalize_edges(_contract_edges(edges, mappings[-1])), "edges"
        )
    if not mappings:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        labels = lookup_join(mapping, final_labels, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    # The first iteration ranks by node value instead of hash, so each star from star_edges contracts in one step.
    ranks = {
        endpoint: F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        for endpoint in "ab"
    }
    ranked = [
        F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))
        for endpoint, rank in ranks.items()
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = (
            edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
            .drop(endpoint)
            .withColumnRenamed("component", endpoint)
        )
    return edges
