"""Nearest neighbours by vantage-point trees, one per shard of the vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.llm.shared import read_table, stored

#: Vectors per tree, queries that one task searches together, and vectors per leaf.
SHARD_ROWS, QUERY_ROWS, LEAF_ROWS = 8_000, 2_000, 256


def distances(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision."""
    return np.sqrt(((points - query) ** 2).sum(axis=-1))


class VantagePointTree:
    """Splits points into those near and those far from a vantage point, again and again."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, seed: int = 5) -> None:
        self.ids, self.points, self.draw = ids, points, np.random.default_rng(seed)
        self.root = self._node(np.arange(len(ids)))

    def _node(self, rows: np.ndarray) -> tuple:
        if len(rows) <= LEAF_ROWS:
            return (rows,)
        vantage = self.points[self.draw.choice(rows)]
        away = distances(self.points[rows], vantage)
        radius = np.median(away)
        near = away <= radius
        if near.all():  # at least half of the points are copies: keep the farthest apart, if any
            near = away < radius
            if not near.any():
                return (rows,)
            radius = away[near].max()
        return vantage, radius, away.max(), self._node(rows[near]), self._node(rows[~near])

    def nearest(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """For each query the ``k`` nearest other ids and their distances, ties to the smaller id.

        A side of a split is left out if the triangle inequality puts all of it farther away than the
        ``k``-th best so far. A ``factor`` above 1 scales that lower bound up and so leaves out more, at
        the risk of missing some; 1 searches exactly. Missing places have distance infinity.
        """
        self.own, self.queries, self.factor = ids, queries, factor
        self.best = np.full((len(ids), k), np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        self._visit(self.root, np.arange(len(ids)))
        return self.found, self.best

    def _visit(self, node: tuple, rows: np.ndarray) -> None:
        if not len(rows):
            return
        if len(node) == 1:
            self._compare(node[0], rows)
            return
        vantage, radius, _, near, far = node
        away = distances(self.queries[rows], vantage)
        inside = away <= radius
        for first, second, own in ((near, far, inside), (far, near, ~inside)):
            self._visit(first, rows[own])
            gap = np.abs(away[own] - radius) * self.factor
            self._visit(second, rows[own][gap <= self.best[rows[own], -1] * (1 + 1e-9) + 1e-12])

    def _compare(self, members: np.ndarray, rows: np.ndarray) -> None:
        k = self.best.shape[1]
        for row in rows:
            away = distances(self.points[members], self.queries[row])
            ids = self.ids[members]
            use = (away <= self.best[row, -1]) & (ids != self.own[row])
            if use.any():
                away, ids = np.concatenate([self.best[row], away[use]]), np.concatenate([self.found[row], ids[use]])
                order = np.lexsort((ids, away))[:k]
                self.best[row], self.found[row] = away[order], ids[order]


def _search(k: int, factor: float):
    def run(table: pa.Table) -> pa.Table:
        points = np.array(table["vector"].to_pylist(), np.float64)
        ids, asks = table["vec_id"].to_numpy(), table["asks"].to_numpy()
        tree = VantagePointTree(ids[~asks], points[~asks])
        found, best = tree.nearest(ids[asks], points[asks], k, factor)
        use = np.isfinite(best)
        owner = np.repeat(ids[asks], k).reshape(-1, k)
        return pa.table({"query_id": owner[use], "vec_id": found[use], "score": best[use]})

    return run


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Distinct ``vec_id`` and ``vector`` of the rows whose vector is not null, empty or zero and all finite."""
    vector = F.col("embedding").cast("array<double>")
    rows = embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector")).filter("vec_id IS NOT NULL AND size(vector) > 0")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.filter(finite & F.exists("vector", lambda x: x != 0)).distinct()


def nearest_vectors(embeddings: DataFrame, every: int = 100, k: int = 10, factor: float = 1.0) -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``embeddings`` needs ``vec_id`` and ``embedding``; other columns are ignored. Queries are the rows
    whose id is divisible by ``every``; candidates are all rows but the query's own. ``score`` is the
    Euclidean distance; ties go to the smaller id. Vectors are dealt over shards at random, each shard
    has its own tree, and blocks of queries search every shard. See
    :meth:`VantagePointTree.nearest` for ``factor``.

    Vectors that are null, empty or zero, or hold null or non-finite components, take no part, nor do
    rows without an id. Repeated rows count once; vectors are compared with those of their own length
    only. An empty table gives an empty result.
    """
    vectors = stored(usable_vectors(embeddings), "vectors")
    counts = vectors.agg(F.count("*"), F.count_if(F.col("vec_id") % every == 0)).first()
    shards, blocks = counts[0] // SHARD_ROWS + 1, counts[1] // QUERY_ROWS + 1
    own, all_of = F.xxhash64("vec_id"), lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    length = F.size("vector").alias("length")
    members = vectors.select("vec_id", "vector", length, F.pmod(own, F.lit(shards)).alias("shard"), all_of(blocks).alias("block"), F.lit(False).alias("asks"))
    queries = vectors.filter(F.col("vec_id") % every == 0).select(
        "vec_id", "vector", length, all_of(shards).alias("shard"), F.pmod(own, F.lit(blocks)).alias("block"), F.lit(True).alias("asks")
    )
    found = members.unionByName(queries).groupBy("length", "shard", "block").applyInArrow(
        _search(k, factor), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"))
