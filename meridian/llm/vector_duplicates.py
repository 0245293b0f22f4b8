"""Near-duplicate vectors by range search on a robust-pruned neighbour graph.

Vectors are dealt to the shards of their nearest centroids, so shards overlap. Each shard builds a
flat graph, and a vector's lists from all its shards are united. Searches start at a shard's medoid,
walk greedily towards the query, and then expand through everything within range. Links are
confirmed in double precision, and recall is audited against brute force for a sample of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.components import LocalParts, connected_components
from meridian.llm.shared import read_table, stored
from meridian.llm.vector_search import usable_vectors

#: Vectors per part of a shard, shards per vector to begin with, and the most centroids.
PART_ROWS, OVERLAP, MOST_SHARDS = 3_000, 4, 2_048
#: Centroids are fitted on about this many vectors at most, chosen by a hash of their id.
CENTROID_ROWS = 10_000
#: Candidates, random long links and the limit of links per vector in one shard's graph; the
#: stretch within which a detour over a closer neighbour makes a link superfluous.
CANDIDATES, LONG_LINKS, DEGREE, STRETCH = 40, 8, 24, 1.2
BEAM, GREEDY_STEPS, QUERIES_AT_ONCE = 16, 40, 500
#: Vectors to audit among those with many links, and among those with at most ``FEW`` links found, where most have
#: none at all; the average recall that both kinds must reach.
AUDITED, AUDITED_FEW, FEW, LEAST_RECALL = 200, 2_000, 20, 0.95


def _unit(rows: pa.ChunkedArray | pa.Array) -> np.ndarray:
    x = np.array(rows.to_pylist(), np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_centroids(x: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means: ``k`` unit vectors, or fewer if there are not as many points."""
    draw = np.random.default_rng(11)
    centroids = x[draw.permutation(len(x))[:k]]
    for _ in range(8):
        owner = (x @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, owner, x)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centroids)
    return centroids


def pruned_graph(x: np.ndarray) -> np.ndarray:
    """Neighbours of each row of ``x`` (unit vectors), padded with -1: ``DEGREE`` at most, and as many links back.

    Going from near to far, a candidate is dropped if a neighbour kept before is closer to it than
    the row itself is by the factor ``STRETCH``. Random candidates keep separate groups reachable.
    """
    n = len(x)
    if n < 2:
        return np.full((n, 1), -1)
    alike = (x @ x.T).astype(np.float32)
    np.fill_diagonal(alike, -2)
    c = min(CANDIDATES, n - 1)
    near = np.argpartition(-alike, c - 1, axis=1)[:, :c]
    rows = np.arange(n)[:, None]
    near = np.take_along_axis(near, np.argsort(-alike[rows, near], axis=1), axis=1)
    near = np.hstack([near, np.random.default_rng(13).integers(0, n, (n, LONG_LINKS))])
    apart = np.sqrt(np.maximum(2 - 2 * alike, 0))
    away = apart[rows, near]
    alive, kept = near != rows, np.zeros(near.shape, bool)
    for i in range(near.shape[1]):
        limit = DEGREE if i >= c else DEGREE - LONG_LINKS
        kept[:, i] = alive[:, i] & (kept.sum(axis=1) < limit)
        detour = STRETCH * apart[near[:, i, None], near] <= away
        alive[:, i + 1 :] &= ~(detour & kept[:, i, None])[:, i + 1 :]
    start, at = np.nonzero(kept)
    end = near[start, at]
    order = np.lexsort((apart[start, end], end))
    start, end = start[order], end[order]
    turn = np.arange(len(end)) - np.searchsorted(end, end)
    back = np.full((n, DEGREE), -1)
    back[end[turn < DEGREE], turn[turn < DEGREE]] = start[turn < DEGREE]
    return np.hstack([np.where(kept, near, -1), back])


class RangeSearch:
    """Finds all nodes of a graph within range of each query."""

    def __init__(self, x: np.ndarray, links: np.ndarray, least: float) -> None:
        self.x, self.links, self.least = x.astype(np.float32), links, least - 1e-5
        self.medoid = int((x @ x.mean(axis=0)).argmax()) if len(x) else 0

    def near(self, queries: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Boolean matrix of queries by nodes. ``own`` is each query's place among the nodes, or -1."""
        queries = queries.astype(np.float32)
        self.seen = np.zeros((len(queries), len(self.x)), bool)
        self.found = np.zeros_like(self.seen)
        self._walk(queries)
        missed = np.flatnonzero(own >= 0)
        self.found[missed, own[missed]] = self.seen[missed, own[missed]] = True
        self._expand(queries)
        return self.found

    def _walk(self, queries: np.ndarray) -> None:
        rows = np.arange(len(queries))
        beam = np.full((len(queries), BEAM), self.medoid)
        score = np.full((len(queries), BEAM), -np.inf, np.float32)
        score[:, 0] = queries @ self.x[self.medoid]
        done = np.zeros((len(queries), BEAM), bool)
        self.seen[:, self.medoid], self.found[:, self.medoid] = True, score[:, 0] >= self.least
        for _ in range(GREEDY_STEPS):
            open_score = np.where(done, -np.inf, score)
            best = open_score.argmax(axis=1)
            going = np.isfinite(open_score[np.arange(len(rows)), best]) & (score.max(axis=1) < self.least)
            rows, beam, score, done, best = rows[going], beam[going], score[going], done[going], best[going]
            if not len(rows):
                return
            at = np.arange(len(rows))
            done[at, best] = True
            near = self.links[beam[at, best]]
            new = (near >= 0) & ~self.seen[rows[:, None], near]
            alike = np.einsum("qd,qnd->qn", queries[rows], self.x[near])
            q, n = np.nonzero(new)
            self.seen[rows[q], near[q, n]] = True
            self.found[rows[q], near[q, n]] = alike[q, n] >= self.least
            score = np.hstack([score, np.where(new, alike, -np.inf)])
            beam, done = np.hstack([beam, near]), np.hstack([done, np.zeros_like(new)])
            top = np.argpartition(-score, BEAM - 1, axis=1)[:, :BEAM]
            beam, score, done = (np.take_along_axis(a, top, axis=1) for a in (beam, score, done))

    def _expand(self, queries: np.ndarray) -> None:
        fresh = self.found.copy()
        while fresh.any():
            reached = np.zeros_like(fresh)
            q, v = np.nonzero(fresh)
            for column in self.links.T:
                to = column[v]
                reached[q[to >= 0], to[to >= 0]] = True
            reached &= ~self.seen
            self.seen |= reached
            q, v = np.nonzero(reached)
            fresh = np.zeros_like(fresh)
            for i in range(0, len(q), 100_000):
                a, b = q[i : i + 100_000], v[i : i + 100_000]
                fresh[a, b] = np.einsum("nd,nd->n", queries[a], self.x[b]) >= self.least
            self.found |= fresh


def _build(table: pa.Table) -> pa.Table:
    ids, links = table["rep"].to_numpy(), pruned_graph(_unit(table["vector"]))
    lists = [ids[row[row >= 0]] for row in links]
    return pa.table({"rep": table["rep"], "links": pa.array(lists, pa.list_(pa.int64()))})


def _in_range(least: float):
    """Search one part of a shard for one block of its members.

    Two vectors may meet in several shards; only the first shard that they share counts the link.
    Rows with ``other`` hold links that join parts of the block, rows without it hold counts.
    """

    def run(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        x, ids, weights = _unit(table["vector"]), table["rep"].to_numpy(), table["weight"].to_numpy()
        shards, shard = np.array(table["shards"].to_pylist()), table["shard"][0].as_py()
        nodes, queries = np.flatnonzero(~asks), np.flatnonzero(asks)
        nodes = nodes[np.argsort(ids[nodes])]
        known = ids[nodes]
        if not len(nodes) or not len(queries):
            return pa.table([pa.array([], pa.int64())] * 3, ["rep", "other", "n"])

        def places(wanted: np.ndarray) -> np.ndarray:
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            return np.where(known[at] == wanted, at, -1)

        lists = table["links"].take(pa.array(nodes)).to_pylist()
        links = np.full((len(nodes), max(1, *(len(a or ()) for a in lists))), -1)
        for i, own in enumerate(lists):
            links[i, : len(own or ())] = places(np.array(own or (), np.int64))
        search = RangeSearch(x[nodes], links, least)
        everyone = np.concatenate([known, ids[queries]])
        parts, place = LocalParts(len(np.unique(everyone))), np.unique(everyone, return_inverse=True)[1]
        named = np.unique(everyone)
        out: list[tuple[int, int | None, int]] = []
        for i in range(0, len(queries), QUERIES_AT_ONCE):
            block = queries[i : i + QUERIES_AT_ONCE]
            own = places(ids[block])
            found = search.near(x[block], own)
            found[own >= 0, own[own >= 0]] = False
            hit = np.flatnonzero(found.any(axis=1))
            found = found[hit] & (x[block[hit]] @ x[nodes].T >= least)
            met = np.zeros_like(found)
            for a in shards[block[hit]].T:
                for b in shards[nodes].T:
                    met |= (a[:, None] == b) & (a < shard)[:, None]
            counts = (found & ~met) @ weights[nodes]
            for row, near, n in zip(hit, found, counts, strict=True):
                rep = int(ids[block[row]])
                out.append((rep, None, int(n)))
                node = place[len(known) + i + row]
                out += [(rep, int(named[k]), 0) for k in parts.join(node, place[np.flatnonzero(near)])]
        columns = zip(*out, strict=True) if out else [()] * 3
        return pa.table([pa.array(list(c), pa.int64()) for c in columns], ["rep", "other", "n"])

    return run


def _found_links(points: DataFrame, centroids: np.ndarray, overlap: int, least: float) -> DataFrame:
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(-(_unit(batch.column(2)) @ centroids.T), axis=1, kind="stable")[:, :overlap]
            yield batch.append_column("shards", pa.array(list(order.astype(np.int32)), pa.list_(pa.int32())))

    placed = stored(points.mapInArrow(nearest, "rep long, weight long, vector array<double>, shards array<int>"), "placed")
    members = placed.withColumn("shard", F.explode("shards"))
    parts = members.groupBy("shard").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
    members = members.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("rep"), F.col("parts")))
    lists = members.select("shard", "part", "rep", "vector").groupBy("shard", "part").applyInArrow(_build, "rep long, links array<long>")
    graph = stored(lists.groupBy("rep").agg(F.array_distinct(F.flatten(F.collect_list("links"))).alias("links")), "graph")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    columns = ["shard", "part", "block", "asks", "rep", "weight", "vector", "shards", "links"]
    nodes = members.join(graph, "rep").select("*", every.alias("block"), F.lit(False).alias("asks")).select(columns)
    queries = members.withColumnRenamed("part", "block").select("*", every.alias("part"), F.lit(True).alias("asks"))
    queries = queries.withColumn("links", F.lit(None).cast("array<long>")).select(columns)
    cells = nodes.union(queries).groupBy("shard", "part", "block")
    return stored(cells.applyInArrow(_in_range(least), "rep long, other long, n long"), "links")


def audited_recall(points: DataFrame, links: DataFrame, least: float) -> float:
    """Average share of a vector's links that were found, by comparing a sample of vectors with all vectors.

    Every vector with links weighs the same, however many it has. Those with few links and those with
    many are averaged apart, and the lower average is returned, so neither kind can hide losses of the other.
    """
    found = points.join(links.groupBy("rep").agg(F.sum("n").alias("n")), "rep", "left").fillna(0, ["n"])
    few = F.col("n") <= FEW
    sizes = found.agg(F.count_if(few), F.count_if(~few)).first()
    turn = F.xxhash64("rep", F.lit(1))
    chosen = found.filter(
        F.when(few, F.pmod(turn, F.lit(max(sizes[0], 1))) < AUDITED_FEW).otherwise(F.pmod(turn, F.lit(max(sizes[1], 1))) < AUDITED)
    ).toArrow()
    if not chosen.num_rows:
        return 1.0
    ids, x = chosen["rep"].to_numpy(), _unit(chosen["vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        true = np.zeros(len(ids))
        for batch in batches:
            near = (_unit(batch.column(2)) @ x.T >= least) & (batch.column(0).to_numpy()[:, None] != ids)
            row, column = np.nonzero(near)
            true += np.bincount(column, batch.column(1).to_numpy()[row], len(ids))
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(true.astype(np.int64))], ["rep", "true"])

    counted = points.mapInArrow(compare, "rep long, true long").groupBy("rep").agg(F.sum("true").alias("true")).toArrow()
    true = counted["true"].to_numpy()[np.argsort(counted["rep"].to_numpy())]
    n = chosen["n"].to_numpy()[np.argsort(ids)]
    kinds = [(true > 0) & (true <= FEW), true > FEW]
    return min((float(np.minimum(n[k] / true[k], 1).mean()) for k in kinds if k.any()), default=1.0)


def _links(points: DataFrame, total: int, least: float) -> DataFrame:
    """Links among ``total`` vectors of one length, searched with more overlap until the audit passes."""
    sample = points.filter(F.pmod(F.xxhash64("rep"), F.lit(total)) < CENTROID_ROWS).select("vector").toArrow()
    sample = sample if sample.num_rows else points.limit(1).select("vector").toArrow()
    centroids = fit_centroids(_unit(sample["vector"]), min(MOST_SHARDS, OVERLAP * total // PART_ROWS + 1))
    overlap = min(OVERLAP, len(centroids))
    links = _found_links(points, centroids, overlap, least)
    while overlap < len(centroids) and audited_recall(points, links, least) < LEAST_RECALL:
        overlap = min(2 * overlap, len(centroids))
        links = _found_links(points, centroids, overlap, least)
    return links


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``embeddings``.

    ``embeddings`` needs ``vec_id`` and ``embedding``; other columns are ignored. Two vectors are linked
    if their cosine is at least ``least``. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id that links reach, and ``kept`` marks the rows with that id.
    If the audit finds too few links, the search is repeated with more overlap between shards.

    Vectors that are null, empty or zero, or hold null or non-finite components, have no links, nor do
    rows without an id, which are kept. Rows that share an id count as one vector. Vectors are compared
    with those of their own length only. An empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    vectors = stored(usable_vectors(embeddings), "vectors")
    points = stored(vectors.groupBy("vector").agg(F.min("vec_id").alias("rep"), F.count("*").alias("weight")).select("rep", "weight", "vector"), "points")
    lengths = points.groupBy(F.size("vector").alias("length")).count().filter("count > 1").orderBy("length").collect()
    links = spark.createDataFrame([], "rep long, other long, n long")
    for row in lengths:
        links = links.union(_links(points.filter(F.size("vector") == row["length"]), row["count"], least))
    components = connected_components(links.select(F.col("rep").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("rep").agg(F.sum("n").alias("n"))
    grouped = points.join(counts, "rep", "left").join(components.withColumnRenamed("node", "rep"), "rep", "left")
    found = vectors.join(grouped, "vector").groupBy("vec_id").agg(
        F.max(F.col("weight") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.min(F.coalesce("component", "rep")).alias("component")
    )
    rows = embeddings.select(F.col("vec_id").cast("long")).join(found, "vec_id", "left")
    return rows.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and classes of all embeddings at a cosine of 0.9."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
