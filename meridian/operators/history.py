"""History and change data: type-2 histories from repeated extracts, snapshot
merges, gaps-and-islands runs, change tracking and daily expansion.

All windows partition by the entity key and order by extract time, so a
window partition holds one entity's extracts (bounded by the number of
extracts), never a whole table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.calendar import instant


def _null_safe_equal(cols: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return cond


def latest_extract(df: DataFrame, loaded_at: str) -> DataFrame:
    """Distinct rows of the newest extract (rows whose load time is the maximum)."""
    newest = df.agg(F.max(loaded_at)).scalar()
    return df.filter(F.col(loaded_at) == newest).distinct()


def scd2_from_extracts(
    df: DataFrame,
    key: str,
    loaded_at: str,
    tie_order: Sequence[Column] = (),
) -> DataFrame:
    """Type-2 history from repeated full extracts.

    A version is a distinct combination of every column except ``loaded_at``;
    identical rows collapse even across other versions. ``valid_from`` is the
    version's first load; ``valid_to`` is the next version's start minus 1 ms,
    or for the last version null when the key is in the newest extract, else
    the key's last load time.
    """
    attrs = [c for c in df.columns if c != loaded_at]
    versions = df.groupBy(*attrs).agg(
        F.min(loaded_at).alias("valid_from"), F.max(loaded_at).alias("__last_load")
    )
    newest = df.agg(F.max(loaded_at)).scalar()
    w = Window.partitionBy(key).orderBy(F.col("valid_from"), *tie_order)
    per_key = Window.partitionBy(key)
    key_last = F.max("__last_load").over(per_key)
    nxt = F.lead("valid_from").over(w)
    valid_to = F.coalesce(
        nxt - F.expr("INTERVAL 1 MILLISECOND"),
        F.when(key_last != newest, key_last),
    )
    out = versions.withColumn("valid_to", valid_to).drop("__last_load")
    return out.withColumn("is_current", F.col("valid_to").isNull())


def dedupe_per_extract(df: DataFrame, key: str, loaded_at: str, order: Sequence[Column]) -> DataFrame:
    """One row per key and extract, the first by ``order``."""
    w = Window.partitionBy(key, loaded_at).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def collapse_runs(df: DataFrame, key: str, order: str, cols: Sequence[str]) -> DataFrame:
    """Gaps and islands: consecutive rows (by ``order``) with equal ``cols`` form a run.

    Returns key, cols, run_start, run_end (next run's start) and rows.
    """
    w = Window.partitionBy(key).orderBy(order)
    prev_equal = F.lit(True)
    for c in cols:
        prev_equal = prev_equal & F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.row_number().over(w) == 1
    flagged = df.withColumn("__new", F.when(first | ~prev_equal, 1).otherwise(0))
    islands = flagged.withColumn("__run", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = islands.groupBy(key, "__run").agg(
        *[F.first(c).alias(c) for c in cols],
        F.min(order).alias("run_start"),
        F.count("*").alias("rows"),
    )
    wr = Window.partitionBy(key).orderBy("__run")
    return runs.withColumn("run_end", F.lead("run_start").over(wr)).drop("__run")


def merge_snapshot(
    history: DataFrame,
    current: DataFrame,
    key: str,
    check_cols: Sequence[str],
    at: dt.datetime,
) -> DataFrame:
    """Merge one extract into a type-2 history by changed check columns.

    Open rows whose columns changed close at ``at`` and a new row opens; keys
    missing from the extract close (hard delete) and reopen if they return.
    Closed rows pass through untouched.
    """
    ts = instant(at)
    closed = history.filter(F.col("valid_to").isNotNull())
    open_rows = history.filter(F.col("valid_to").isNull())
    o = open_rows.select(*[F.col(c).alias(f"o_{c}") for c in [key, *check_cols, "valid_from"]])
    c = current.select(*[F.col(x).alias(f"c_{x}") for x in [key, *check_cols]])
    j = o.join(c, F.col(f"o_{key}") == F.col(f"c_{key}"), "full")
    same = _null_safe_equal(check_cols, "o_", "c_")
    has_o, has_c = F.col(f"o_{key}").isNotNull(), F.col(f"c_{key}").isNotNull()

    kept_or_closed = j.filter(has_o).select(
        F.col(f"o_{key}").alias(key),
        *[F.col(f"o_{x}").alias(x) for x in check_cols],
        F.col("o_valid_from").alias("valid_from"),
        F.when(has_c & same, F.lit(None).cast("timestamp")).otherwise(ts).alias("valid_to"),
    )
    opened = j.filter(has_c & (~has_o | ~same)).select(
        F.col(f"c_{key}").alias(key),
        *[F.col(f"c_{x}").alias(x) for x in check_cols],
        ts.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )
    cols = [key, *check_cols, "valid_from", "valid_to"]
    return closed.select(*cols).unionByName(kept_or_closed).unionByName(opened)


def merge_by_update_time(
    history: DataFrame, current: DataFrame, key: str, columns: Sequence[str], at: dt.datetime, updated: str = "updated_at"
) -> DataFrame:
    """Merge one extract into a type-2 history by the rows' own update time.

    A version opens if its key has no open one, or if ``updated`` moved on; other changes alone open
    none. It starts at ``updated``, or at ``at`` where that lies after the extract or within stored
    history. A replaced version ends where the next starts; keys missing from the extract close at ``at``.
    ``columns`` includes ``updated``.
    """
    ts = instant(at)
    is_open = F.col("valid_to").isNull()
    stored = history.groupBy(key).agg(
        F.max(F.greatest("valid_from", "valid_to")).alias("__latest"),
        F.bool_or(is_open).alias("__open"),
        F.max(F.when(is_open, F.col(updated))).alias("__known"),
    )
    moved = F.col(updated).isNotNull() & (F.col("__known").isNull() | (F.col(updated) > F.col("__known")))
    was_open, present = F.coalesce("__open", F.lit(False)), F.coalesce("__present", F.lit(False))
    fits = (F.col(updated) <= ts) & (F.col("__latest").isNull() | (F.col(updated) > F.col("__latest")))
    changes = (
        stored.join(current.select(key, *columns, F.lit(True).alias("__present")), key, "full")
        .withColumn("__opens", present & (~was_open | moved))
        .withColumn("__start", F.when(fits, F.col(updated)).otherwise(ts))
    )
    opened = changes.filter("__opens").select(
        key, *columns, F.col("__start").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to")
    )
    ends = changes.filter(was_open & (~present | F.col("__opens"))).select(
        key, F.when(present, F.col("__start")).otherwise(ts).alias("__end")
    )
    kept = history.join(ends, key, "left").select(
        key, *columns, "valid_from", F.coalesce("valid_to", "__end").alias("valid_to")
    )
    return kept.unionByName(opened)


def snapshot_history_batch(
    extracts: DataFrame, key: str, loaded_at: str, check_cols: Sequence[str]
) -> DataFrame:
    """The history that merging every extract in order would produce, in one pass.

    Extract ordinals come from the (small) set of distinct load times. A row
    opens a version when the key was absent from the previous extract or a
    check column changed; a version closes at the first extract after its
    last row (a change or a disappearance), or stays open.
    """
    times = extracts.select(loaded_at).distinct()
    ordinals = times.withColumn("__k", F.row_number().over(Window.orderBy(loaded_at)))
    x = extracts.join(ordinals, loaded_at)
    w = Window.partitionBy(key).orderBy("__k")
    changed = F.lit(False)
    for c in check_cols:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    prev_k = F.lag("__k").over(w)
    flagged = x.withColumn("__new", F.when(prev_k.isNull() | (prev_k != F.col("__k") - 1) | changed, 1).otherwise(0))
    grouped = flagged.withColumn(
        "__v", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).groupBy(key, "__v").agg(
        *[F.first(c).alias(c) for c in check_cols],
        F.min(loaded_at).alias("valid_from"),
        (F.max("__k") + 1).alias("__close_k"),
    )
    close_times = ordinals.select(F.col("__k").alias("__close_k"), F.col(loaded_at).alias("valid_to"))
    return grouped.join(close_times, "__close_k", "left").select(key, *check_cols, "valid_from", "valid_to")


def last_changed(df: DataFrame, key: str, loaded_at: str, tracked: Sequence[str]) -> DataFrame:
    """Per key: first seen, last change of tracked columns, extracts since then."""
    w = Window.partitionBy(key).orderBy(loaded_at)
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.row_number().over(w) == 1
    marked = df.withColumn("__change", F.when(first | changed, F.col(loaded_at)))
    per_key = marked.groupBy(key).agg(
        F.min(loaded_at).alias("first_seen_at"),
        F.max("__change").alias("last_changed_at"),
        F.max(loaded_at).alias("__last"),
    )
    since = marked.join(per_key.select(key, "last_changed_at"), key).groupBy(key).agg(
        F.count_if(F.col(loaded_at) >= F.col("last_changed_at")).cast("int").alias("extracts_since_change")
    )
    return per_key.join(since, key)


def expand_daily(
    versions: DataFrame, key: str, as_of: dt.date, date_col: str = "snapshot_date"
) -> DataFrame:
    """One row per key and day: the last version started that day, covering
    date(valid_from) <= d < date(valid_to), or through ``as_of`` when open.
    When versions overlap on a day, the later ``valid_from`` wins; between
    versions starting at the same instant, the one valid longest wins."""
    start_day = F.to_date("valid_from")
    longest = F.col("valid_to").desc_nulls_first()
    w = Window.partitionBy(key, start_day).orderBy(F.col("valid_from").desc(), longest)
    kept = versions.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")
    end_excl = F.coalesce(F.to_date("valid_to"), F.date_add(F.lit(as_of), 1))
    days = kept.filter(end_excl > start_day).withColumn(
        date_col, F.explode(F.sequence(start_day, F.date_sub(end_excl, 1)))
    )
    rank = Window.partitionBy(key, date_col).orderBy(F.col("valid_from").desc(), longest)
    return days.withColumn("__rn", F.row_number().over(rank)).filter("__rn = 1").drop("__rn")
