"""Streams equal their batch definitions, and a rerun after completion changes nothing."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F
from meridian.sources.tables import Tables
from meridian.streaming import clickstream as streams


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def first_arrivals(raw):
    w = Window.partitionBy("event_id").orderBy("collector_tstamp", "derived_tstamp")
    return raw.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def arriving_files(spark, folder, tmp_path):
    """The raw event table split into monthly files, delivered one file per micro-batch."""
    source = str(tmp_path / "arrivals")
    raw = Tables(spark, folder).raw_events
    raw.withColumn("m", F.date_format("collector_tstamp", "yyyy-MM")).repartition("m").write.partitionBy("m").parquet(source)
    flat = str(tmp_path / "flat")
    os.makedirs(flat)
    for month_dir in sorted(os.listdir(source)):
        if month_dir.startswith("m="):
            for f in os.listdir(os.path.join(source, month_dir)):
                if f.endswith(".parquet"):
                    shutil.copy(os.path.join(source, month_dir, f), os.path.join(flat, f"{month_dir[2:]}-{f}"))
    return flat, raw


def test_sessions_stream_equals_batch(spark, small, tmp_path):
    flat, raw = arriving_files(spark, small, tmp_path)
    root = str(tmp_path / "sessions")
    streamed = streams.run_sessions(spark, flat, root)
    batch = streams.sessions_by_gap(first_arrivals(raw).select(*streams.STORED_COLUMNS))
    assert rows(streamed) == rows(batch.select("domain_userid", "session_start", "session_end", "events"))
    again = streams.run_sessions(spark, flat, root)
    assert rows(again) == rows(streamed)


def test_activity_stream_equals_batch(spark, small, tmp_path):
    flat, raw = arriving_files(spark, small, tmp_path)
    streamed = streams.run_event_activity(spark, flat, str(tmp_path / "activity"))
    batch = streams.daily_activity(first_arrivals(raw.filter(F.col("app_id").isNotNull())).select(*streams.STORED_COLUMNS))
    assert rows(streamed) == rows(batch)


def test_page_view_copies_are_found_across_batches_and_late_views_count(spark, tmp_path):
    def deliver(*views):
        # Made-up page views: the id of the view and its day in 2023.
        context = '{"schema": "x", "data": [{"schema": "a/web_page/b", "data": {"id": "%s"}}]}'
        made = [(f"{v}{day}", "page_view", dt.datetime(2023, 1, 1, 12) + dt.timedelta(days=day), context % v) for v, day in views]
        spark.createDataFrame(made, "event_id string, event string, collector_tstamp timestamp, contexts string").coalesce(1).write.mode(
            "append"
        ).parquet(str(tmp_path / "arrivals"))
        found = streams.run_page_view_dedupe(spark, *(str(tmp_path / name) for name in ("arrivals", "sink", "cp")))
        return sorted(r.event_id for r in found.collect())

    assert deliver(("a", 0), ("b", 0), ("b", 1)) == ["a0", "b0"]
    assert deliver(("a", 5), ("c", 40)) == ["a0", "b0", "c40"]
    assert deliver(("a", 11), ("a", 20), ("late", 2)) == ["a0", "a20", "b0", "c40", "late2"]


def test_bucketed_sessions_equal_plain_gap_sessions(spark, small):
    events = first_arrivals(Tables(spark, small).raw_events).select(*streams.STORED_COLUMNS)
    w = Window.partitionBy("domain_userid").orderBy("derived_tstamp")
    prev = F.lag("derived_tstamp").over(w)
    gap = 30 * 60 * 1_000_000
    plain = (
        events.withColumn("__new", F.when(prev.isNull() | (F.unix_micros("derived_tstamp") - F.unix_micros(prev) > gap), 1).otherwise(0))
        .withColumn("__s", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("domain_userid", "__s")
        .agg(
            F.min("derived_tstamp").alias("session_start"),
            F.timestamp_micros(F.unix_micros(F.max("derived_tstamp")) + gap).alias("session_end"),
            F.count("*").alias("events"),
        )
        .drop("__s")
    )
    assert rows(streams.sessions_by_gap(events)) == rows(plain)


def test_sessions_chain_across_hours_and_midnights(spark):
    # Made-up cookie activity: a session over midnight, a 35-minute break, then one session
    # running through the next two midnights in steps of 29 minutes.
    base = dt.datetime(2023, 5, 1, 23, 40)
    offsets = [0, 25, 50, 75, 24 * 60 + 10, 24 * 60 + 35, 24 * 60 + 70]  # minutes
    times = [base + dt.timedelta(minutes=m) for m in offsets]
    times += [base + dt.timedelta(minutes=m) for m in range(24 * 60 + 70, 3 * 24 * 60, 29)]
    events = spark.createDataFrame(
        [(f"e{i}", "web-app", "c1", t, t) for i, t in enumerate(times)],
        "event_id string, app_id string, domain_userid string, collector_tstamp timestamp, derived_tstamp timestamp",
    )
    got = sorted((r.session_start, r.events) for r in streams.sessions_by_gap(events).collect())
    assert got == [(times[0], 4), (times[4], 2), (times[6], len(times) - 6)]


def test_stream_upsert_equals_latest_row_per_key(spark, tiny, tmp_path):
    from meridian.sources.tables import SCHEMAS
    from meridian.sources.versioned import VersionedTable

    source = str(tmp_path / "changes")
    accounts = Tables(spark, tiny).accounts
    # Deliver the accounts twice, the second copy as newer versions of the same keys.
    accounts.write.parquet(f"{source}/a")
    accounts.withColumn("updated_at", F.col("updated_at") + F.expr("INTERVAL 1 DAY")).withColumn(
        "account_name", F.upper("account_name")
    ).write.parquet(f"{source}/b")
    stream = spark.readStream.schema(SCHEMAS["accounts"]).option("maxFilesPerTrigger", 1).parquet(f"{source}/*")
    table = VersionedTable(spark, str(tmp_path / "table"))
    out = streams.run_stream_upsert(spark, stream, table, "account_id", "updated_at", str(tmp_path / "cp"))
    want = accounts.withColumn("account_name", F.upper("account_name")).withColumn(
        "updated_at", F.col("updated_at") + F.expr("INTERVAL 1 DAY")
    )
    assert rows(out) == rows(want.select(*out.columns))


def test_all_matches_gives_empty_arrays(spark):
    from meridian.functions.text import all_matches

    df = spark.createDataFrame([("see https://a.example/x and https://b.example/y",), ("none",), (None,)], "t string")
    got = [r.m for r in df.select(all_matches("t", r"https://[^ ]+").alias("m")).collect()]
    assert got == [["https://a.example/x", "https://b.example/y"], [], []]
