"""Incremental extraction: cursor windows with a late-data overlap, keyed
upserts, id-range backfills and full reloads on schema drift.

The target's cursor (greatest updated time or id) is read with one
aggregate; the source is filtered on it so the predicate reaches the scan.
New state is written as a new table version and published only after the
write succeeds, so a stopped run can simply be rerun.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.calendar import collected_time, instant
from meridian.sources.versioned import HadoopFS, VersionedTable

OVERLAP = dt.timedelta(minutes=30)
#: Writes that a backfill is divided into at most; a stop costs at most the work of one.
BACKFILL_WRITES = 16


class InvertedWindow(ValueError):
    """The extraction window starts after it ends."""


def extract_window(target: DataFrame | None, cursor_col: str, as_of: dt.datetime, overlap: dt.timedelta = OVERLAP):
    """(start, end): start = target's greatest cursor minus ``overlap``; end = ``as_of``."""
    newest = collected_time(target.agg(F.max(cursor_col)).first()[0]) if target is not None else None
    if newest is None:
        return None, as_of
    start = newest - overlap
    if start > as_of:
        raise InvertedWindow(f"extraction window starts at {start}, after its end {as_of}")
    return start, as_of


def upsert(target: DataFrame, changes: DataFrame, key: str, order_col: str) -> DataFrame:
    """Latest change per key replaces the target row with that key, or is added."""
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    latest = changes.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")
    return target.join(latest.select(key), key, "left_anti").unionByName(latest)


def sync_incremental(
    spark: SparkSession,
    source: DataFrame,
    table: VersionedTable,
    key: str,
    cursor_col: str,
    as_of: dt.datetime,
    overlap: dt.timedelta = OVERLAP,
) -> DataFrame:
    """One incremental run: window from the target's cursor, upsert, publish."""
    target = table.read()
    start, end = extract_window(target, cursor_col, as_of, overlap)
    window = F.col(cursor_col) <= instant(end)
    if start is not None:
        window = window & (F.col(cursor_col) >= instant(start))
    changes = source.filter(window)
    merged = changes if target is None else upsert(target.select(*source.columns), changes, key, cursor_col)
    version = table.write(merged.select(*source.columns))
    written = table.read(version)
    new_cursor = collected_time(written.agg(F.max(cursor_col)).first()[0])
    table.publish(version, cursor=new_cursor.isoformat() if new_cursor else None)
    return written


def backfill_by_range(
    spark: SparkSession, source: DataFrame, target_path: str, key: str, step: int
) -> DataFrame:
    """Append source rows with ``key`` above the target's greatest key, range by range.

    Ranges are ``step`` keys wide. A write takes one or more of them, with about as many rows as the
    others, so gaps between keys cost nothing. Each write is a filtered read of the source (pushed to the
    scan) and an append to the target folder; a stop between writes resumes from the target's new greatest key.
    """
    fs = HadoopFS(spark)

    def target_max():
        if not fs.exists(f"{target_path}/_SUCCESS") and not fs.list_names(target_path):
            return None
        return spark.read.parquet(target_path).agg(F.max(key)).first()[0]

    first, top = source.agg(F.min(key), F.max(key)).first()
    low = target_max()
    if low is None:
        low = first - 1
    if top is not None and low < top:
        number = F.expr(f"(`{key}` - {low} - 1) div {step}")
        shares = [i / BACKFILL_WRITES for i in range(1, BACKFILL_WRITES)]
        lasts = source.filter(F.col(key) > low).agg(F.percentile_approx(number, shares)).first()[0]
        for high in sorted({min(low + (last + 1) * step, top) for last in lasts} | {top}):
            chunk = source.filter((F.col(key) > F.lit(low)) & (F.col(key) <= F.lit(high)))
            chunk.write.mode("append").parquet(target_path)
            low = high
    return spark.read.schema(source.schema).parquet(target_path)


def column_set(columns: Sequence[str], ignore: Sequence[str] = ("uploaded_at",)) -> set[str]:
    skip = {c.lower() for c in ignore}
    return {c.lower() for c in columns if c.lower() not in skip}


def resync_on_drift(
    spark: SparkSession, source: DataFrame, table: VersionedTable, as_of: dt.datetime, load_col: str = "uploaded_at"
) -> tuple[DataFrame, bool]:
    """Reload the whole source into a new version when column sets differ; returns (table, reloaded)."""
    current = table.read()
    if current is not None and column_set(current.columns, [load_col]) == column_set(source.columns, [load_col]):
        return current, False
    reload = source.withColumn(load_col, instant(as_of))
    version = table.write(reload)
    table.publish(version, cursor=as_of.isoformat())
    return table.read(version), True
