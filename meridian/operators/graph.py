"""Parent-pointer forests (roots, paths, depths, cycles) and groups of records linked by shared keys.

Paths are found by pointer doubling: each round joins every node's walk so
far with the walk of the node it reaches next, so the number of rounds (and
Spark jobs) grows with log2 of the depth, not with the depth. Cycles are cut
just before the first revisit. Rounds cut their lineage every few steps with
a reliable ``checkpoint()`` in the session's checkpoint folder, so a lost
executor recomputes a few rounds, not the whole loop.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LEVELS = 10_000
CHECKPOINT_EVERY = 4


class _Levels:
    """Keeps each iteration's rows cached and cuts the lineage every few levels.

    Cached levels keep plans small; a reliable checkpoint every
    ``CHECKPOINT_EVERY`` levels bounds how far a lost executor has to
    recompute.
    """

    def __init__(self) -> None:
        self.count = 0
        self.cached: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        self.count += 1
        if self.count % CHECKPOINT_EVERY == 0:
            return df.checkpoint(eager=True)
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self.cached.append(kept)
        return kept

    def keep_result(self, df: DataFrame) -> DataFrame:
        """Store the assembled result, then drop the cached levels it was built from."""
        result = df.checkpoint(eager=True)
        self.release()
        return result

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()
        self.cached.clear()


def resolve_paths(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Root and root-to-node path of every node of a parent-pointer forest.

    ``nodes`` holds one row per id. A parent absent from ``nodes`` ends the
    walk at the current node. A walk that would revisit a node stops before
    it. Returns ``id, root, path (array, root first), in_cycle,
    parent_missing`` where ``parent_missing`` marks a non-null parent that
    is absent.

    Pointer doubling: every node keeps the upward walk it has found so far and
    the next hop beyond it; each round joins that state with the state of the
    next hop, doubling every walk, so a forest of depth d takes about
    log2(d) rounds (one join and one check each) however many nodes it has.
    Concatenated walks are de-duplicated in order, which cuts a walk just
    before its first revisit.
    """
    levels_kept = _Levels()
    n = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
    ids = n.select(F.col("id").alias("__known"))
    flagged = n.join(ids, F.col("parent") == F.col("__known"), "left").select(
        "id",
        (F.col("parent").isNotNull() & F.col("__known").isNull()).alias("parent_missing"),
        F.when(F.col("__known").isNotNull(), F.col("parent")).alias("next"),
    )
    state = levels_kept.keep(
        flagged.select("id", "parent_missing", F.array("id").alias("up"), "next", F.lit(False).alias("in_cycle"))
    )
    for turn in range(MAX_LEVELS + 1):
        if state.filter(F.col("next").isNotNull()).isEmpty():
            break
        if turn == MAX_LEVELS:
            raise RuntimeError(f"walks are still open after {MAX_LEVELS} rounds")
        hop = state.select(
            F.col("id").alias("__hop"),
            F.col("up").alias("__hop_up"),
            F.col("next").alias("__hop_next"),
            F.col("in_cycle").alias("__hop_cycle"),
        )
        joined = state.join(hop, F.col("next") == F.col("__hop"), "left")
        walked = F.concat("up", F.coalesce("__hop_up", F.array().cast(state.schema["up"].dataType)))
        distinct = F.array_distinct(walked)
        # A walk revisits when the joined walks overlap, or when the next hop's walk already stopped at a revisit.
        revisit = (F.size(distinct) < F.size(walked)) | F.coalesce(F.col("__hop_cycle"), F.lit(False))
        active = F.col("next").isNotNull()
        state = levels_kept.keep(
            joined.select(
                "id",
                "parent_missing",
                F.when(active, distinct).otherwise(F.col("up")).alias("up"),
                F.when(active & ~revisit, F.col("__hop_next")).alias("next"),
                (F.col("in_cycle") | (active & revisit)).alias("in_cycle"),
            )
        )
    result = state.select(
        "id",
        F.element_at("up", -1).alias("root"),
        F.reverse("up").alias("path"),
        "in_cycle",
        "parent_missing",
    )
    return levels_kept.keep_result(result)


def linked_groups(links: DataFrame, node: str, key: str) -> DataFrame:
    """For each ``node`` the least node that shared keys link it to, directly or through others (``group``).

    ``links`` holds a row for each node and key. Every node points at the least node known so far. In each
    round nodes learn, through their keys, where their neighbours' pointers lead, pass it on to the node they
    point at, and skip ahead along their own pointer. That takes about log2 rounds of the longest
    chain. Nodes meet at their keys, never in pairs.
    """
    kept = _Levels()
    pairs = kept.keep(links.select(F.col(node).alias("node"), F.col(key).alias("key")).filter("node IS NOT NULL AND key IS NOT NULL").distinct())
    state = kept.keep(pairs.select("node", F.col("node").alias("to")).distinct())
    before = None
    for _ in range(MAX_LEVELS):
        ahead = state.join(state.select(F.col("node").alias("to"), F.col("to").alias("next")), "to")
        least = pairs.join(ahead, "node").groupBy("key").agg(F.min("next").alias("least"))
        seen = pairs.join(least, "key").groupBy("node").agg(F.min("least").alias("least"))
        learned = F.array(*[F.struct(F.col(a).alias("node"), F.col(b).alias("to")) for a, b in (("to", "least"), ("node", "least"), ("node", "next"))])
        state = kept.keep(ahead.join(seen, "node").select(F.inline(learned)).groupBy("node").agg(F.min("to").alias("to")))
        total = state.agg(F.sum(F.col("to").cast("decimal(38,0)"))).first()[0]  # pointers only ever go down
        if total == before:
            return kept.keep_result(state.select(F.col("node").alias(node), F.col("to").alias("group")))
        before = total
    raise RuntimeError(f"groups still grow after {MAX_LEVELS} rounds")
