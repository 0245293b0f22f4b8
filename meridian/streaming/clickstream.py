"""Structured Streaming versions of the incremental clickstream jobs.

* page-view de-duplication: a copy is dropped only when an earlier copy arrived
  within the lookback. Each micro-batch stores the last arrival of its page
  views, and later ones read those that are recent enough to matter.
* daily activity and sessions: each micro-batch is de-duplicated against the
  event ids already stored, appended to a stored event table (idempotent per
  batch id), and only the affected results (days within the trailing window
  of a touched day, or the touched cookies' sessions) are rebuilt from stored
  rows, so late rows count however late they are.

Every query keeps its progress in a checkpoint folder; rerunning after a stop
resumes from the last committed batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.functions.calendar import collected_time, instant
from meridian.functions.events import context_entries, context_entry
from meridian.plans.clickstream import rolling_distinct
from meridian.session import run_folder, use_utc
from meridian.sources.incremental import upsert
from meridian.sources.tables import SCHEMAS
from meridian.sources.versioned import HadoopFS, VersionedTable

LOOKBACK = dt.timedelta(days=7)
SESSION_GAP = dt.timedelta(minutes=30)

PAGE_VIEW_COLUMNS = ["page_view_id", "event_id", "collector_tstamp", "derived_tstamp", "domain_sessionid", "page_url"]
PAGE_VIEW_SCHEMA = T.StructType(
    [
        T.StructField("page_view_id", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("collector_tstamp", T.TimestampType()),
        T.StructField("derived_tstamp", T.TimestampType()),
        T.StructField("domain_sessionid", T.StringType()),
        T.StructField("page_url", T.StringType()),
    ]
)
LAST_SEEN_SCHEMA = T.StructType([T.StructField("page_view_id", T.StringType()), T.StructField("last_seen", T.TimestampType())])


def event_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Raw events arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(SCHEMAS["raw_events"]).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------------------
# Page views: first arrival within the lookback
# ---------------------------------------------------------------------------

def page_views(events: DataFrame) -> DataFrame:
    page_view_id = context_entry(context_entries("contexts"), "/web_page/")["id"]
    return (
        events.filter(F.col("event") == "page_view")
        .withColumn("page_view_id", page_view_id)
        .filter(F.col("page_view_id").isNotNull())
        .select(*PAGE_VIEW_COLUMNS)
    )


def mark_first_arrivals(views: DataFrame, last_seen: DataFrame) -> DataFrame:
    """``is_first`` says that no copy arrived within the lookback before, neither here nor among ``last_seen``."""
    w = Window.partitionBy("page_view_id").orderBy(F.asc_nulls_last("collector_tstamp"), "event_id")
    seen = last_seen.groupBy("page_view_id").agg(F.max("last_seen").alias("last_seen"))
    before = F.greatest("last_seen", F.lag("collector_tstamp").over(w))
    late_enough = F.coalesce(F.col("collector_tstamp") > before + F.lit(LOOKBACK), F.lit(False))
    is_only = F.col("last_seen").isNull() & (F.row_number().over(w) == 1)
    return views.join(seen, "page_view_id", "left").withColumn("is_first", is_only | late_enough).drop("last_seen")


def _read_batches(spark: SparkSession, folder: str, schema: T.StructType, but: int | None = None) -> DataFrame:
    """What the micro-batches stored below ``folder``, without batch ``but``."""
    names = [n for n in HadoopFS(spark).list_names(folder) if n.startswith("batch=") and n != f"batch={but}"]
    if not names:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*[f"{folder}/{n}" for n in names])


def run_page_view_dedupe(spark: SparkSession, source: str, sink: str, checkpoint: str, pattern: str = "*.parquet") -> DataFrame:
    """Append the first arrivals of each micro-batch to ``sink``; replaying a batch id replaces its folders."""
    seen_folder = f"{sink}_last_seen"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        last_seen = _read_batches(spark, seen_folder, LAST_SEEN_SCHEMA, but=batch_id)
        earliest = collected_time(batch.agg(F.min("collector_tstamp")).first()[0]) if batch_id else None
        if earliest:
            last_seen = last_seen.filter(F.col("last_seen") >= instant(earliest - LOOKBACK))
        marked = mark_first_arrivals(page_views(batch), last_seen).persist(StorageLevel.DISK_ONLY)
        seen = marked.groupBy("page_view_id").agg(F.max("collector_tstamp").alias("last_seen"))
        seen.write.mode("overwrite").parquet(f"{seen_folder}/batch={batch_id}")
        marked.filter("is_first").select(*PAGE_VIEW_COLUMNS).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
        marked.unpersist()

    _run(event_stream(spark, source, pattern).writeStream.foreachBatch(each_batch), checkpoint)
    return _read_batches(spark, sink, PAGE_VIEW_SCHEMA)


# ---------------------------------------------------------------------------
# Stored, de-duplicated events fed by micro-batches
# ---------------------------------------------------------------------------

STORED_COLUMNS = ["event_id", "app_id", "domain_userid", "collector_tstamp", "derived_tstamp"]


def _first_arrivals(batch: DataFrame) -> DataFrame:
    w = Window.partitionBy("event_id").orderBy("collector_tstamp", "derived_tstamp")
    return batch.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def store_new_events(spark: SparkSession, batch: DataFrame, batch_id: int, store: str) -> DataFrame:
    """Append this batch's events not stored before; replaying a batch id replaces its folder."""
    fs = HadoopFS(spark)
    fresh = _first_arrivals(batch.select(*STORED_COLUMNS))
    others = [n for n in fs.list_names(store) if n.startswith("batch=") and n != f"batch={batch_id}"]
    if others:
        seen = spark.read.parquet(*[f"{store}/{n}" for n in others]).select("event_id")
        fresh = fresh.join(seen, "event_id", "left_anti")
    fresh.write.mode("overwrite").parquet(f"{store}/batch={batch_id}")
    return spark.read.parquet(f"{store}/batch={batch_id}")


def stored_events(spark: SparkSession, store: str) -> DataFrame:
    fs = HadoopFS(spark)
    parts = [f"{store}/{n}" for n in fs.list_names(store) if n.startswith("batch=")]
    schema = T.StructType([f for f in SCHEMAS["raw_events"].fields if f.name in STORED_COLUMNS])
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*parts).select(*STORED_COLUMNS)


def daily_activity(events: DataFrame, days: int = 28) -> DataFrame:
    per_day = events.withColumn("activity_date", F.to_date("derived_tstamp"))
    counts = per_day.groupBy("app_id", "activity_date").agg(
        F.count("*").alias("events"), F.countDistinct("domain_userid").alias("cookies")
    )
    rolling = rolling_distinct(per_day, "domain_userid", "activity_date", days, keys=["app_id"]).select(
        "app_id", F.col("day").alias("activity_date"), F.col("rolling").alias("cookies_28d")
    )
    return counts.join(rolling, ["app_id", "activity_date"], "left").select(
        "app_id",
        "activity_date",
        F.col("events").cast("long").alias("events"),
        F.col("cookies").cast("long").alias("cookies"),
        F.col("cookies_28d").cast("long").alias("cookies_28d"),
    )


def run_event_activity(spark: SparkSession, source: str, root: str, pattern: str = "*.parquet", days: int = 28) -> DataFrame:
    """Daily events, cookies and trailing cookies per app, updated per micro-batch.

    Each batch touches some (app, day) pairs; only days from the earliest
    touched day to the latest plus ``days - 1`` (per app) can change, so those
    are recomputed from the stored events of the same range extended
    ``days - 1`` back, and replace their rows in a new result version.
    """
    store = f"{root}/events"
    fs = HadoopFS(spark)
    stream = event_stream(spark, source, pattern).filter(F.col("app_id").isNotNull())

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = store_new_events(spark, batch, batch_id, store)
        bounds = fresh.groupBy("app_id").agg(
            F.min(F.to_date("derived_tstamp")).alias("__lo"),
            F.date_add(F.max(F.to_date("derived_tstamp")), days - 1).alias("__hi"),
        )
        day = F.to_date("derived_tstamp")
        window_rows = stored_events(spark, store).join(bounds, "app_id").filter(
            (day >= F.date_sub("__lo", days - 1)) & (day <= F.col("__hi"))
        )
        rebuilt = (
            daily_activity(window_rows.drop("__lo", "__hi"), days)
            .join(bounds, "app_id")
            .filter(F.col("activity_date").between(F.col("__lo"), F.col("__hi")))
            .drop("__lo", "__hi")
        )
        versions = [n for n in fs.list_names(f"{root}/activity") if n.startswith("v") and n != f"v{batch_id:09d}"]
        if versions:
            previous = spark.read.parquet(f"{root}/activity/{versions[-1]}")
            kept = previous.join(bounds, "app_id", "left").filter(
                F.col("__lo").isNull() | ~F.col("activity_date").between(F.col("__lo"), F.col("__hi"))
            ).drop("__lo", "__hi")
            rebuilt = kept.unionByName(rebuilt)
        rebuilt.write.mode("overwrite").parquet(f"{root}/activity/v{batch_id:09d}")

    _run(stream.writeStream.foreachBatch(each_batch), f"{root}/checkpoint")
    versions = [n for n in fs.list_names(f"{root}/activity") if n.startswith("v")]
    return spark.read.parquet(f"{root}/activity/{versions[-1]}")


def _close_runs(df: DataFrame, keys: list[str], gap_us: int) -> DataFrame:
    """Number runs within ``keys``: a run continues while the next start is within the gap of the last end."""
    w = Window.partitionBy(*keys).orderBy("start_us", "end_us")
    prev_end = F.lag("end_us").over(w)
    new = F.when(prev_end.isNull() | (F.col("start_us") - prev_end > gap_us), 1).otherwise(0)
    return df.withColumn("__new", new).withColumn("__run", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))


def sessions_by_gap(events: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Sessions per cookie: a new session whenever the previous event is more than ``gap`` earlier.

    Built in three levels so no task sorts one cookie's whole history:
    events are sessionised within (cookie, hour); those pieces are merged
    within (cookie, day); then each day's first and last pieces are linked
    across midnights with one small row pair per cookie and day.
    """
    gap_us = int(gap.total_seconds() * 1_000_000)
    ts = F.unix_micros("derived_tstamp")
    e = events.select("domain_userid", ts.alias("start_us"), ts.alias("end_us")).withColumn(
        "__hour", F.floor(F.col("start_us") / 3_600_000_000)
    )
    hourly = (
        _close_runs(e, ["domain_userid", "__hour"], gap_us)
        .groupBy("domain_userid", "__hour", "__run")
        .agg(F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us"), F.count("*").alias("events"))
        .withColumn("__day", F.floor(F.col("start_us") / 86_400_000_000))
    )
    daily = (
        _close_runs(hourly.drop("__run"), ["domain_userid", "__day"], gap_us)
        .groupBy("domain_userid", "__day", "__run")
        .agg(F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us"), F.sum("events").alias("events"))
    )
    # Each day contributes its first and last piece (the same piece when the day has one).
    per_day = daily.groupBy("domain_userid", "__day").agg(
        F.min_by(F.struct("start_us", "end_us"), "start_us").alias("first"),
        F.max_by(F.struct("start_us", "end_us"), "start_us").alias("last"),
    )
    ends = per_day.select(
        "domain_userid",
        F.explode(
            F.array(
                F.struct(F.col("first.start_us").alias("start_us"), F.col("first.end_us").alias("end_us")),
                F.struct(F.col("last.start_us").alias("start_us"), F.col("last.end_us").alias("end_us")),
            )
        ).alias("p"),
    ).select("domain_userid", "p.start_us", "p.end_us").distinct()
    chains = _close_runs(ends, ["domain_userid"], gap_us).withColumn(
        "anchor_us", F.min("start_us").over(Window.partitionBy("domain_userid", "__run"))
    ).select("domain_userid", "start_us", "anchor_us")
    anchored = daily.join(chains, ["domain_userid", "start_us"], "left").withColumn(
        "anchor_us", F.coalesce("anchor_us", "start_us")
    )
    sessions = anchored.groupBy("domain_userid", "anchor_us").agg(
        F.min("start_us").alias("s"), F.max("end_us").alias("e"), F.sum("events").alias("events")
    )
    return sessions.select(
        "domain_userid",
        F.timestamp_micros("s").alias("session_start"),
        F.timestamp_micros(F.col("e") + gap_us).alias("session_end"),
        F.col("events").cast("long").alias("events"),
    )


def run_sessions(spark: SparkSession, source: str, root: str, pattern: str = "*.parquet") -> DataFrame:
    """Closed sessions per cookie; each batch rebuilds the sessions of the cookies it touched."""
    store = f"{root}/events"
    fs = HadoopFS(spark)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = store_new_events(spark, batch, batch_id, store)
        touched = fresh.select("domain_userid").distinct()
        rebuilt = sessions_by_gap(stored_events(spark, store).join(touched, "domain_userid", "left_semi"))
        parts = [n for n in fs.list_names(f"{root}/sessions") if n.startswith("v")]
        if parts:
            previous = spark.read.parquet(f"{root}/sessions/{parts[-1]}")
            rebuilt = previous.join(touched, "domain_userid", "left_anti").unionByName(rebuilt)
        rebuilt.write.mode("overwrite").parquet(f"{root}/sessions/v{batch_id:09d}")

    _run(event_stream(spark, source, pattern).writeStream.foreachBatch(each_batch), f"{root}/checkpoint")
    parts = [n for n in fs.list_names(f"{root}/sessions") if n.startswith("v")]
    return spark.read.parquet(f"{root}/sessions/{parts[-1]}").select("domain_userid", "session_start", "session_end", "events")


# ---------------------------------------------------------------------------
# Registered jobs: the raw event table read as a stream
# ---------------------------------------------------------------------------

def table_source(spark: SparkSession, data_dir: str, name: str = "raw_events") -> tuple[str, str]:
    """Folder and file pattern of a table to stream, which may be one file or a folder of files."""
    use_utc(spark)
    table = f"{data_dir}/{name}.parquet"
    return (table, "*.parquet") if HadoopFS(spark).is_folder(table) else (data_dir, f"{name}.parquet")


def stream_dedupe_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_page_views")
    source, pattern = table_source(spark, data_dir)
    return run_page_view_dedupe(spark, source, f"{root}/sink", f"{root}/checkpoint", pattern)


def stream_event_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    source, pattern = table_source(spark, data_dir)
    return run_event_activity(spark, source, run_folder(spark, "stream_activity"), pattern)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    source, pattern = table_source(spark, data_dir)
    return run_sessions(spark, source, run_folder(spark, "stream_sessions"), pattern)


# ---------------------------------------------------------------------------
# Keyed upserts from a stream
# ---------------------------------------------------------------------------

def run_stream_upsert(
    spark: SparkSession,
    stream: DataFrame,
    table: VersionedTable,
    key: str,
    order_col: str,
    checkpoint: str,
) -> DataFrame:
    """Apply a stream of changed rows to a versioned table: latest row per key wins.

    Each micro-batch is merged with the published version and written as a new
    version; a stored row that is later than the batch's row stays; the batch id is published
    with it, so replaying a batch after a failure is skipped rather than
    applied twice, and a late overlap of already-applied rows changes nothing.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        done = table.cursor()
        if done is not None and int(done) >= batch_id:
            return
        current = table.read()
        if current is None:
            latest = Window.partitionBy(key).orderBy(F.col(order_col).desc())
            merged = batch.withColumn("__rn", F.row_number().over(latest)).filter("__rn = 1").drop("__rn")
        else:
            changes = batch.select(*current.columns)
            stored = current.join(changes.select(key), key, "left_semi").select(*current.columns)
            merged = upsert(current, changes.unionByName(stored), key, order_col)
        version = table.write(merged)
        table.publish(version, cursor=str(batch_id))

    _run(stream.writeStream.foreachBatch(each_batch), checkpoint)
    return table.read()


def run_account_changes(spark: SparkSession, source: str, root: str, pattern: str = "*.parquet") -> DataFrame:
    """The accounts that a feed of changes leaves, each with its latest state.

    The latest change of an account is the one made last, whatever order changes arrive in. Deletes
    stay in the stored copy, so an older change that arrives after one has no effect.
    """
    changes = spark.readStream.schema(SCHEMAS["account_changes"]).option("pathGlobFilter", pattern).parquet(source)
    changes = changes.withColumn("made", F.struct("changed_at", "change_id"))
    latest = run_stream_upsert(spark, changes, VersionedTable(spark, f"{root}/accounts"), "account_id", "made", f"{root}/checkpoint")
    return latest.filter("operation <> 'delete'").select(
        "account_id", "account_name", "sales_segment", "billing_country", "changed_at", "change_id"
    )


def stream_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account changes applied as a stream to a versioned copy of the accounts."""
    source, pattern = table_source(spark, data_dir, "account_changes")
    return run_account_changes(spark, source, run_folder(spark, "account_changes"), pattern)
