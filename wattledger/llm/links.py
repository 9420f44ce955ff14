"""Duplicate clustering that aggregates links within each task instead of materializing every pair."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.operators.components import connected_components
from wattledger.operators.joins import lookup_join
from wattledger.scratch import Store

FOREST_SCHEMA = "node bigint, root bigint, n_links bigint"


class SpanningForest:
    """A union-find structure that reduces one task's links to per-node link counts and a spanning forest.

    Each node represents ``copies`` rows, so a link to it counts that many times.
    """

    def __init__(self, ids: np.ndarray, copies: np.ndarray):
        self._ids, self._copies = ids, copies
        self._roots = np.arange(len(ids))
        self._links = np.zeros(len(ids), np.int64)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add links between pairs of node indices. No pair may be added twice, in either direction."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def rows(self) -> pa.Table:
        """Return a ``FOREST_SCHEMA`` row for every linked node, with the minimum id in its tree as the root."""
        linked = np.flatnonzero(self._links)
        min_ids = self._ids.copy()
        np.minimum.at(min_ids, self._roots, self._ids)
        return pa.table(
            {
                "node": self._ids[linked],
                "root": min_ids[self._roots[linked]],
                "n_links": self._links[linked],
            }
        )


def merge_forests(forests: DataFrame, store: Store) -> DataFrame:
    """Return each linked ``node`` with its total ``n_links`` and ``component_id``, its component's minimum node id."""
    forests = store(forests)
    labels = store(connected_components(forests.selectExpr("node AS a", "root AS b")))
    component_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    link_counts = forests.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return (
        lookup_join(labels, component_ids, "component")
        .join(link_counts, "node")
        .drop("component")
    )
