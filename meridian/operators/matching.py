"""One-to-one matches between two kinds of dated records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_ROUNDS = 1_000


def match_nearest(left: DataFrame, right: DataFrame, keys: Sequence[str], within_days: int) -> DataFrame:
    """Pairs of records that are each other's nearest in time, none used twice: ``left_id``, ``right_id``, ``days``.

    Both sides have ``id``, the date ``on`` and the ``keys`` in which partners agree; rows with a null among
    these take no part. In each round every record chooses the nearest one of the other side that is still
    free (of equally near ones the earlier), and those that choose each other are matched. Each record
    sees only its two neighbours on its key's time line, so the work grows with the records, not with the
    pairs. Partners lie at most ``within_days`` apart.
    """
    complete = " AND ".join(f"{c} IS NOT NULL" for c in ["id", "on", *keys])
    columns = [*keys, "id", "on"]
    free = left.select(*columns, F.lit("l").alias("side")).unionByName(right.select(*columns, F.lit("r").alias("side"))).filter(complete)
    free, matches = free.checkpoint(), []
    for _ in range(MAX_ROUNDS):
        pairs = _mutual_choices(free, keys, within_days).checkpoint()
        if pairs.isEmpty():
            break
        matches.append(pairs)
        taken = pairs.select(F.inline(F.array(F.struct(F.lit("l").alias("side"), F.col("left_id").alias("id")), F.struct(F.lit("r").alias("side"), F.col("right_id").alias("id")))))
        free = free.join(taken, ["side", "id"], "left_anti").checkpoint()
    else:
        raise RuntimeError(f"matches are still found after {MAX_ROUNDS} rounds")
    found = pairs
    for more in matches:
        found = found.unionByName(more)
    return found


def _mutual_choices(free: DataFrame, keys: Sequence[str], within_days: int) -> DataFrame:
    forward = Window.partitionBy(*keys).orderBy("on", "side", "id").rowsBetween(Window.unboundedPreceding, -1)
    backward = Window.partitionBy(*keys).orderBy(F.desc("on"), F.desc("side"), F.desc("id")).rowsBetween(Window.unboundedPreceding, -1)

    def neighbour(side: str, window):
        return F.last(F.when(F.col("side") == side, F.struct("on", "id")), ignorenulls=True).over(window)

    is_left = F.col("side") == "l"
    seen = free.select(
        "side", "id", "on",
        *[F.when(is_left, neighbour("r", w)).otherwise(neighbour("l", w)).alias(name) for name, w in (("before", forward), ("after", backward))],
    )
    gaps = [F.abs(F.date_diff(F.col("on"), F.col(f"{name}.on"))) for name in ("before", "after")]
    nearest = F.when(F.col("after").isNull() | (gaps[0] <= gaps[1]), F.col("before")).otherwise(F.col("after"))
    chosen = seen.withColumn("choice", nearest).withColumn("days", F.abs(F.date_diff("on", "choice.on"))).filter(F.col("days") <= within_days)
    lefts = chosen.filter(is_left).select(F.col("id").alias("left_id"), F.col("choice.id").alias("right_id"), "days")
    rights = chosen.filter(~is_left).select(F.col("choice.id").alias("left_id"), F.col("id").alias("right_id"))
    return lefts.join(rights, ["left_id", "right_id"])
