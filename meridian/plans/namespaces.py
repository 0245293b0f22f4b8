"""Namespace history from repeated full extracts: type-2 versions, snapshot
merges, daily snapshots, plan runs, change tracking, lineage, trials and the
plan in force at event time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.calendar import collected_time, instant, to_date_literal
from meridian.operators.checks import DataTestFailed
from meridian.operators.graph import resolve_paths
from meridian.operators.history import (
    collapse_runs,
    dedupe_per_extract,
    expand_daily,
    last_changed,
    latest_extract,
    merge_by_update_time,
    merge_snapshot,
    scd2_from_extracts,
)
from meridian.plans import clickstream
from meridian.session import run_folder, use_utc
from meridian.sources.tables import SCHEMAS, Tables
from meridian.sources.versioned import VersionedTable

DEFAULT_AS_OF = "2024-02-01"
NAMESPACE_COLUMNS = [f.name for f in SCHEMAS["namespace_extracts"].fields]
CHECK_COLUMNS = ["parent_id", "plan_name", "visibility_level", "namespace_name", "owner_id"]
TRACKED_COLUMNS = ["parent_id", "plan_name", "visibility_level", "namespace_name"]
# Versions that start in the same extract are ordered by name and plan, then by these.
TIE_BREAK_COLUMNS = [
    "parent_id", "owner_id", "namespace_path", "namespace_type", "visibility_level",
    "shared_runners_minutes_limit", "created_at", "updated_at",
]


def namespace_versions(extracts: DataFrame) -> DataFrame:
    """Type-2 history of namespaces with validity intervals."""
    hist = scd2_from_extracts(
        extracts,
        "namespace_id",
        "uploaded_at",
        tie_order=(
            F.col("namespace_name").asc_nulls_first(),
            F.col("plan_name").asc_nulls_first(),
            *[F.col(c).asc_nulls_first() for c in TIE_BREAK_COLUMNS],
        ),
    )
    cols = [c for c in NAMESPACE_COLUMNS if c != "uploaded_at"]
    return hist.select(*cols, "valid_from", "valid_to", "is_current")


def one_row_per_extract(extracts: DataFrame) -> DataFrame:
    """Per namespace and extract: greatest updated_at, then smallest plan (nulls first)."""
    return dedupe_per_extract(
        extracts,
        "namespace_id",
        "uploaded_at",
        [F.col("updated_at").desc(), F.col("plan_name").asc_nulls_first()],
    )


def plan_runs(extracts: DataFrame) -> DataFrame:
    runs = collapse_runs(one_row_per_extract(extracts), "namespace_id", "uploaded_at", ["plan_name"])
    return runs.select(
        "namespace_id", "plan_name", "run_start", "run_end", F.col("rows").cast("long").alias("extracts")
    )


def namespaces_last_changed(extracts: DataFrame) -> DataFrame:
    rows = one_row_per_extract(extracts)
    changes = last_changed(rows, "namespace_id", "uploaded_at", TRACKED_COLUMNS)
    newest = extracts.agg(F.max("uploaded_at")).scalar()
    in_newest = rows.filter(F.col("uploaded_at") == newest).select("namespace_id")
    return changes.join(in_newest, "namespace_id").select(
        "namespace_id", "first_seen_at", "last_changed_at", "extracts_since_change"
    )


def latest_namespaces(extracts: DataFrame) -> DataFrame:
    """Newest extract, one row per namespace (greatest updated_at)."""
    latest = latest_extract(extracts, "uploaded_at")
    w = Window.partitionBy("namespace_id").orderBy(F.col("updated_at").desc(), F.col("namespace_name"))
    return latest.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def namespace_paths(extracts: DataFrame) -> DataFrame:
    paths = resolve_paths(latest_namespaces(extracts), "namespace_id", "parent_id")
    return paths.select(
        F.col("id").alias("namespace_id"),
        F.col("root").alias("ultimate_parent_id"),
        F.col("path").alias("lineage"),
        (F.size("path") - 1).cast("int").alias("depth"),
        "in_cycle",
        "parent_missing",
    )


def trial_conversions(extracts: DataFrame) -> DataFrame:
    trials = (
        extracts.filter(F.col("plan_name") == "trial")
        .groupBy("namespace_id")
        .agg(F.min("uploaded_at").alias("trial_seen_at"))
    )
    paid = extracts.filter(F.col("plan_name").isin("premium", "ultimate")).select(
        "namespace_id", "uploaded_at", "plan_name"
    )
    conv = (
        paid.join(trials, "namespace_id")
        .filter(F.col("uploaded_at") >= F.col("trial_seen_at"))
        .groupBy("namespace_id")
        .agg(F.min_by(F.struct("uploaded_at", "plan_name"), F.struct("uploaded_at", "plan_name")).alias("__c"))
    )
    return trials.join(conv, "namespace_id", "left").select(
        "namespace_id",
        "trial_seen_at",
        F.col("__c").isNotNull().alias("converted"),
        F.col("__c.uploaded_at").alias("converted_at"),
        F.col("__c.plan_name").alias("converted_plan"),
    )


def plan_at_event_time(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Attach the namespace version valid at each event's time (left join)."""
    v = versions.select(
        F.col("namespace_id").alias("__ns"),
        "valid_from",
        "valid_to",
        F.col("plan_name").alias("plan_at_event"),
    )
    ev = events.filter(F.col("namespace_id").isNotNull()).select(
        "event_id", "namespace_id", "derived_tstamp", F.col("plan").alias("context_plan")
    )
    cond = (
        (F.col("namespace_id") == F.col("__ns"))
        & (F.col("valid_from") <= F.col("derived_tstamp"))
        & (F.col("valid_to").isNull() | (F.col("derived_tstamp") < F.col("valid_to")))
    )
    return ev.join(v, cond, "left").select("event_id", "namespace_id", "derived_tstamp", "context_plan", "plan_at_event")


# ---------------------------------------------------------------------------
# Stored history with per-extract merges
# ---------------------------------------------------------------------------

MERGE_COLUMNS = ["namespace_id", *CHECK_COLUMNS, "valid_from", "valid_to"]
UPDATE_TIME_COLUMNS = ["parent_id", "plan_name", "visibility_level", "namespace_name", "updated_at"]


def merge_dedupe_order() -> list:
    """Which copy of a namespace an extract keeps: greatest updated_at, then greatest name;
    remaining ties (copies differing in other columns) go to the smallest values, nulls first."""
    return [
        F.col("updated_at").desc(),
        F.col("namespace_name").desc(),
        *[F.col(c).asc_nulls_first() for c in ("parent_id", "plan_name", "visibility_level", "owner_id")],
    ]


def check_history(history: DataFrame) -> None:
    """At most one open row per namespace and no overlapping intervals."""
    w = Window.partitionBy("namespace_id").orderBy("valid_from")
    bad = (
        history.withColumn("__next", F.lead("valid_from").over(w))
        .groupBy("namespace_id")
        .agg(
            F.count_if(F.col("valid_to").isNull()).alias("open"),
            F.count_if(F.col("__next").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("__next")))).alias("overlaps"),
        )
        .filter("open > 1 OR overlaps > 0")
    )
    if bad.take(1):
        raise DataTestFailed("namespace history has overlapping or repeated open rows")


def update_time_order() -> list:
    """Which copy of a namespace an extract keeps when histories follow ``updated_at``: the last updated
    one, then the smallest values, nulls first."""
    return [F.col("updated_at").desc(), *[F.col(c).asc_nulls_first() for c in UPDATE_TIME_COLUMNS[:-1]]]


def apply_extracts(
    spark: SparkSession,
    extracts: DataFrame,
    table: VersionedTable,
    columns: Sequence[str] = CHECK_COLUMNS,
    merge: Callable[..., DataFrame] = merge_snapshot,
    order: Callable[[], list] = merge_dedupe_order,
) -> DataFrame:
    """Merge every extract newer than the table's cursor, one extract per version.

    The cursor (last applied extract time) is published with each version,
    so a stopped run resumes after the last published extract and replaying
    an applied extract is a no-op.
    """
    deduped = dedupe_per_extract(extracts, "namespace_id", "uploaded_at", order()).select(
        "namespace_id", *columns, "uploaded_at"
    )
    stored_columns = ["namespace_id", *columns, "valid_from", "valid_to"]
    cursor = table.cursor()
    pending = deduped.select("uploaded_at").distinct()
    if cursor is not None:
        pending = pending.filter(F.col("uploaded_at") > instant(dt.datetime.fromisoformat(cursor)))
    # The extract times are a short list of load timestamps (one per load), not data rows.
    times = sorted(collected_time(r[0]) for r in pending.collect())
    history = table.read()
    if history is None:
        empty_schema = deduped.select("namespace_id", *columns).schema
        history = spark.createDataFrame([], empty_schema).select(
            *[F.col(c) for c in ["namespace_id", *columns]],
            F.lit(None).cast("timestamp").alias("valid_from"),
            F.lit(None).cast("timestamp").alias("valid_to"),
        )
    for t in times:
        current = deduped.filter(F.col("uploaded_at") == instant(t)).drop("uploaded_at")
        merged = merge(history, current, "namespace_id", columns, t).select(*stored_columns)
        version = table.write(merged)
        written = table.read(version)
        check_history(written)
        table.publish(version, cursor=t.isoformat())
        history = written
    return history.select(*stored_columns)


# ---------------------------------------------------------------------------
# Registered jobs
# ---------------------------------------------------------------------------

def _extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return Tables(spark, data_dir).namespace_extracts


def namespace_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 namespace history from repeated full extracts."""
    return namespace_versions(_extracts(spark, data_dir))


def namespace_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Namespace history built by merging each extract into a stored table by changed columns."""
    extracts = _extracts(spark, data_dir)
    table = VersionedTable(spark, run_folder(spark, "namespace_history"))
    return apply_extracts(spark, extracts, table)


def latest_namespace_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the newest namespace extract."""
    return latest_extract(_extracts(spark, data_dir), "uploaded_at")


def timestamp_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extract merged into a stored history whose versions follow the namespaces' own update time."""
    extracts = _extracts(spark, data_dir)
    table = VersionedTable(spark, run_folder(spark, "namespace_update_history"))
    return apply_extracts(spark, extracts, table, UPDATE_TIME_COLUMNS, merge_by_update_time, update_time_order)


def daily_namespace_snapshot(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per namespace and day: the last version seen that day."""
    days = expand_daily(namespace_versions(_extracts(spark, data_dir)), "namespace_id", to_date_literal(as_of))
    return days.select(
        "snapshot_date", "namespace_id", "parent_id", "plan_name", "visibility_level", "valid_from", "valid_to"
    )


def namespace_plan_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive extracts with the same plan per namespace."""
    return plan_runs(_extracts(spark, data_dir))


def namespace_last_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each current namespace's tracked attributes last changed."""
    return namespaces_last_changed(_extracts(spark, data_dir))


def namespace_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root, path and depth of every namespace in the newest extract, with cycle and missing-parent flags."""
    return namespace_paths(_extracts(spark, data_dir))


def trial_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each namespace that started a trial moved to a paid plan, and when."""
    return trial_conversions(_extracts(spark, data_dir))


def events_with_plan_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product event with the namespace's plan valid at the event time."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    events = clickstream.with_contexts(clickstream.clean_events(t.raw_events))
    return plan_at_event_time(events, namespace_versions(t.namespace_extracts))
