"""General DataFrame operators the business jobs share: as-of lookups, interval
intersection, alternative-key matching, named breakouts, top rows per group,
fills, shares and distinct counts per group.

Each is a composition of built-in operators chosen so that the work
partitions by the entity key (never a global window over facts) and
aggregates before it joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, values: Sequence[str]) -> DataFrame:
    """Attach to each left row the right row with the latest ``right_ts`` at or before ``left_ts``.

    Both sides are unioned into one timeline per key and the latest right
    values are carried forward with ``last(ignorenulls)``: one shuffle by key,
    no range join.
    """
    l_cols = left.columns
    tagged_left = left.select(
        *l_cols, F.col(left_ts).alias("__t"), F.lit(1).alias("__side"), *[F.lit(None).alias(f"__v_{v}") for v in values]
    )
    tagged_right = right.select(
        *[F.lit(None).cast(left.schema[c].dataType).alias(c) if c != key else F.col(key) for c in l_cols],
        F.col(right_ts).alias("__t"),
        F.lit(0).alias("__side"),
        *[F.col(v).alias(f"__v_{v}") for v in values],
    )
    # Right rows sort before left rows at the same instant, so "at or before" includes ties.
    w = Window.partitionBy(key).orderBy("__t", "__side").rowsBetween(Window.unboundedPreceding, 0)
    timeline = tagged_left.unionByName(tagged_right)
    filled = timeline.select("*", *[F.last(f"__v_{v}", ignorenulls=True).over(w).alias(v) for v in values])
    return filled.filter(F.col("__side") == 1).select(*l_cols, *values)


def intersect_intervals(
    a: DataFrame, b: DataFrame, key: str, start: str = "valid_from", end: str = "valid_to", days: int = 30
) -> DataFrame:
    """Pairs of overlapping intervals of the same key with their intersection (null end = open).

    Intervals meet in the time buckets of ``days`` that they touch, so a key with very many versions
    compares only those that are close in time. A pair counts in the bucket where its intersection starts.
    """
    far = F.lit("9999-12-31 00:00:00").cast("timestamp")
    latest = F.greatest(a.agg(F.max(start)).scalar(), b.agg(F.max(start)).scalar())  # no intersection starts later

    def bucket(time: Column) -> Column:
        return F.floor(F.unix_seconds(time) / (86_400 * days))

    def spread(df: DataFrame, side: str) -> DataFrame:
        rows = df.filter(F.col(end).isNull() | (F.col(start) < F.col(end)))
        touched = F.sequence(bucket(F.col(start)), bucket(F.least(F.coalesce(end, latest), latest, far)))
        touched = F.when(F.col(start) <= latest, touched)
        return rows.select(*[F.col(c).alias(f"{side}_{c}") for c in df.columns], F.explode(touched).alias(f"__{side}"))

    lo = F.greatest(F.col(f"a_{start}"), F.col(f"b_{start}"))
    hi = F.least(F.coalesce(F.col(f"a_{end}"), far), F.coalesce(F.col(f"b_{end}"), far))
    near = (F.col(f"a_{key}") == F.col(f"b_{key}")) & (F.col("__a") == F.col("__b"))
    joined = spread(a, "a").join(spread(b, "b"), near).filter((lo < hi) & (F.col("__a") == bucket(lo)))
    return joined.drop("__a", "__b").withColumn(start, lo).withColumn(end, F.when(hi != far, hi))


def match_any_key(
    left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]], left_id: str, right_cols: Sequence[str]
) -> DataFrame:
    """Match on the first alternative key pair that matches (an OR-join as a union of equi-joins).

    ``keys`` lists (left column, right column) pairs in order of preference;
    each left row keeps its best match, or none.
    """
    matches = None
    for rank, (lk, rk) in enumerate(keys):
        m = left.select(left_id, F.col(lk).alias("__k")).filter(F.col("__k").isNotNull()).join(
            right.select(F.col(rk).alias("__k"), *right_cols), "__k"
        ).select(left_id, *right_cols, F.lit(rank).alias("__rank"))
        matches = m if matches is None else matches.unionByName(m)
    best = matches.groupBy(left_id).agg(F.min_by(F.struct(*right_cols, "__rank"), "__rank").alias("__m"))
    return left.join(best, left_id, "left").select(*left.columns, *[F.col(f"__m.{c}").alias(c) for c in right_cols])


def breakouts(df: DataFrame, grains: Mapping[str, Sequence[str]], measures: Sequence[Column]) -> DataFrame:
    """The same measures at several named grains in one pass (``GROUPING SETS``).

    The result has every grain column (null where not part of the grain) and
    a ``breakout`` column naming the grain.
    """
    all_cols = sorted({c for cols in grains.values() for c in cols})

    def grouping_bits(cols: Sequence[str]) -> int:
        return sum(1 << (len(all_cols) - 1 - i) for i, c in enumerate(all_cols) if c not in cols)

    grouped = df.groupingSets([[F.col(c) for c in cols] for cols in grains.values()], *all_cols).agg(
        *measures, F.grouping_id(*all_cols).alias("__g")
    )
    label = None
    for name, cols in grains.items():
        cond = F.col("__g") == grouping_bits(cols)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return grouped.withColumn("breakout", label).drop("__g")


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int = 1, ties: bool = False) -> DataFrame:
    """The first ``k`` rows per key by ``order`` (QUALIFY); with ``ties`` rows tied at the cut stay."""
    w = Window.partitionBy(*keys).orderBy(*order)
    rank = F.rank().over(w) if ties else F.row_number().over(w)
    return df.withColumn("__rank", rank).filter(F.col("__rank") <= k).drop("__rank")


def top(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order``, with their ``position`` from 1.

    Every task keeps its own first ``n`` rows, so only these are brought together and numbered.
    """
    return df.orderBy(*order).limit(n).withColumn("position", F.row_number().over(Window.orderBy(*order)))


def fill(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], direction: str = "forward") -> DataFrame:
    """Carry the last non-null value forward (or the next one backward) within each key."""
    if direction == "forward":
        w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        return df.select(*[F.last(c, ignorenulls=True).over(w).alias(c) if c in cols else F.col(c) for c in df.columns])
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(0, Window.unboundedFollowing)
    return df.select(*[F.first(c, ignorenulls=True).over(w).alias(c) if c in cols else F.col(c) for c in df.columns])


def fill_across_ranges(df: DataFrame, keys: Sequence[str], ranges: str, order: Sequence[str], col: str) -> DataFrame:
    """Carry the last non-null ``col`` forward within each key, however many rows the key has.

    ``ranges`` divides each key's rows in order, for example by day. A first pass takes the last value of
    every range and hands it to the ranges after it; a second one fills inside each range. So one task
    sorts no more than a range. ``keys`` and ``ranges`` hold no nulls.
    """
    last = df.filter(F.col(col).isNotNull()).groupBy(*keys, ranges).agg(F.max_by(col, F.struct(*order)).alias("__last"))
    present = df.select(*keys, ranges).distinct().join(last, [*keys, ranges], "left")
    earlier = Window.partitionBy(*keys).orderBy(ranges).rowsBetween(Window.unboundedPreceding, -1)
    handed = present.select(*keys, ranges, F.last("__last", ignorenulls=True).over(earlier).alias("__handed"))
    inside = Window.partitionBy(*keys, ranges).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    filled = F.coalesce(F.last(col, ignorenulls=True).over(inside), "__handed")
    return df.join(handed, [*keys, ranges]).withColumn(col, filled).select(*df.columns)


def running_distinct(df: DataFrame, keys: Sequence[str], order: Sequence[str], member: Sequence[str], name: str) -> DataFrame:
    """Distinct members at each step of ``order`` (``name``) and at that or an earlier step (``name_to_date``).

    A member adds to the running count where it first appears, so the count is a sum over steps and no set
    of members is ever held. ``keys`` and ``order`` hold no nulls.
    """
    seen = df.select(*keys, *order, *member).distinct()
    here = seen.groupBy(*keys, *order).agg(F.count("*").alias(name))
    first = seen.groupBy(*keys, *member).agg(F.min(F.struct(*order)).alias("__first"))
    new = first.groupBy(*keys, *[F.col(f"__first.{c}").alias(c) for c in order]).agg(F.count("*").alias("__new"))
    so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(F.coalesce("__new", F.lit(0))).over(so_far)
    return here.join(new, [*keys, *order], "left").withColumn(f"{name}_to_date", total).drop("__new")


def share_of_total(df: DataFrame, keys: Sequence[str], value: str, name: str = "share") -> DataFrame:
    """Each row's share of its group's total (RATIO_TO_REPORT); null when the total is 0."""
    total = F.sum(value).over(Window.partitionBy(*keys))
    return df.withColumn(name, F.when(total != 0, F.col(value) / total))


def distinct_per_group(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """COUNT(DISTINCT col) per group attached to every row: aggregate, then join back."""
    counts = df.groupBy(*keys).agg(F.countDistinct(col).alias(name))
    return df.join(counts, list(keys), "left")
