"""Clique detection in large groups of near-duplicates, using one comparison per member.

Exhaustive comparison is quadratic in the size of the group. Instead, each member is compared with a pivot, the group's
most central member. Any two members share at least the pivot tokens that both contain, so members sufficiently similar
to the pivot are guaranteed to link with each other. They form a clique, which needs no internal comparisons.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.operators.joins import lookup_join
from wattledger.scratch import Store


def with_cliques(
    token_sets: DataFrame,
    min_percent: int,
    family_size_threshold: int,
    pairwise: bool,
    store: Store,
) -> DataFrame:
    """Add a ``clique`` column: the pivot's ``node`` for sets similar enough to a pivot, otherwise null.

    Each ``family`` with more than ``family_size_threshold`` sets gets a pivot. If ``pairwise`` is true, all pairs in a
    clique are linked. Otherwise members need only link to the pivot, which admits many more and still connects them.
    """
    centre = F.max(F.struct("centrality", "node", "n_shingles")).alias("centre")
    families = token_sets.groupBy("family").agg(F.count("*").alias("members"), centre)
    large_families = families.filter(F.col("members") > family_size_threshold).select(
        "members", "centre.node"
    )
    pivots = lookup_join(token_sets, store(large_families), "node")
    pivots = store(
        pivots.selectExpr(
            "members", "node AS pivot", "n_shingles AS pivot_size", "tokens AS core"
        )
    )

    # An edit to the token used as the family key moves a set to another family, so try every pivot token as a key.
    candidates = pivots.select(
        F.explode("core").alias("family"), "members", "pivot", "pivot_size"
    )
    size_columns = "pivot_size", "centre.n_shingles"
    size_filter = 100 * F.least(*size_columns) >= min_percent * F.greatest(
        *size_columns
    )
    eligible = candidates.join(families.drop("members"), "family").filter(size_filter)
    family_pivots = eligible.groupBy("family").agg(
        F.max(F.struct("members", "pivot"))["pivot"].alias("pivot")
    )

    overlap = "CAST(size(array_intersect(tokens, core)) AS bigint)"
    if pairwise:
        is_similar = f"{100 + min_percent} * (2 * {overlap} - size(core)) >= {2 * min_percent} * n_shingles"
    else:
        is_similar = f"node = pivot OR {100 + min_percent} * {overlap} >= {min_percent} * (n_shingles + pivot_size)"
    sets_with_pivots = lookup_join(
        token_sets, store(family_pivots.join(pivots, "pivot")), "family", "left"
    )
    return sets_with_pivots.selectExpr(
        *token_sets.columns, f"IF({is_similar}, pivot, NULL) AS clique"
    )


def build_clique_forests(token_sets: DataFrame) -> DataFrame:
    """Return the links in each clique from :func:`with_cliques` as :class:`~wattledger.llm.links.SpanningForest` rows."""
    members = token_sets.dropna(subset="clique")
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    return lookup_join(members, cliques, "clique").selectExpr(
        "node", "root", "total - copies AS n_links"
    )
