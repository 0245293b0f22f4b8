"""Connected components of an undirected graph by alternating large-star and small-star steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.shared import stored


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low") % 1_000_003)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node that reaches a smaller one.

    ``edges`` has two long columns, ``a`` and ``b``; the order within a pair, repeats, self-links
    and nulls do not matter. Nodes without links, and the smallest node of each component, are not in the
    result. Each step
    points nodes at the smallest of their neighbours, so a node with very many neighbours costs one
    row per neighbour and never a list. Steps repeat until no pointer changes.
    """
    current = stored(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(),
        "components",
    )
    before = _fingerprint(current)
    while before[0]:
        both = current.union(current.select("low", "node"))
        least = both.groupBy("node").agg(F.min("low").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = both.filter("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("m").alias("low"))
        large = large.filter("node <> low").distinct()
        down = large.groupBy("node").agg(F.min("low").alias("m"))
        moved = large.join(down, "node").select(F.col("low").alias("node"), F.col("m").alias("low"))
        current = stored(
            moved.filter("node <> low").union(down.select("node", F.col("m").alias("low"))).distinct(), "components"
        )
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    return current.select("node", F.col("low").alias("component"))


class LocalParts:
    """Which of the nodes ``0 .. n - 1`` of one task are joined so far."""

    def __init__(self, n: int) -> None:
        self.part = np.arange(n)

    def join(self, node: int, near: np.ndarray) -> np.ndarray:
        """Join ``node`` with ``near``; returns the members of ``near`` that were not joined with it before."""
        parts, which = np.unique(self.part[near], return_index=True)
        new = parts != self.part[node]
        self.part[np.isin(self.part, parts[new])] = self.part[node]
        return near[which[new]]
