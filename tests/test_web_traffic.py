"""Web traffic loaded date by date equals the jobs that read all events at once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meridian.operators.checks import DataTestFailed
from meridian.plans import web_traffic
from meridian.session import run_folder
from tests.compare import rows_of_spark


def tables_of(spark, root):
    tables = web_traffic.TrafficTables(spark, root)
    state = tables.published()
    return tables.events(state), tables.sessions(state)


def view(event: str, day: int, collected: int, session: str, page: str = "p") -> tuple:
    # Made-up tracker events; the page view id is the event's own unless ``page`` says otherwise.
    contexts = f'{{"schema": "x", "data": [{{"schema": "a/web_page/b", "data": {{"id": "{page}{event}"}}}}]}}'
    at, seen = (dt.datetime(2023, 1 + d // 28, 1 + d % 28, 12, tzinfo=dt.UTC) for d in (day, collected))
    return event, "web-app", "page_view", at, seen, "2023-01-01 00:00:00", f"visitor of {session}", session, "https://a.example/", contexts


COLUMNS = (
    "event_id string, app_id string, event string, derived_tstamp timestamp, collector_tstamp timestamp, dvce_created_tstamp string,"
    " domain_userid string, domain_sessionid string, page_url string, contexts string"
)


def test_late_and_repeated_events_repair_earlier_loads(spark):
    first = [view("a", 0, 0, "s"), view("b", 1, 1, "s"), view("c", 2, 2, "t"), view("d", 3, 3, "u")]
    later = [view("late", 26, 60, "s"), view("c", 60, 60, "v"), view("e", 61, 61, "u")]
    raw = spark.createDataFrame([*first, *later], COLUMNS).withColumn("v_tracker", F.lit(None).cast("string"))
    root = run_folder(spark, "traffic-test")
    web_traffic.build_traffic(raw.filter("collector_tstamp < '2023-02-01'"), root, 1)
    assert {r.domain_sessionid: r.page_views for r in tables_of(spark, root)[1].collect()} == {"s": 2, "t": 1, "u": 1}

    stopped = web_traffic.TrafficTables(spark, root)  # a run that ends after one of its loads
    stopped.load(raw, dt.date(2023, 3, 5))
    assert {r.domain_sessionid for r in tables_of(spark, root)[1].collect()} == {"s", "t", "u"}
    found = web_traffic.build_traffic(raw, root, 1)
    events, sessions = tables_of(spark, root)
    assert sorted(r.event_id for r in events.collect()) == ["a", "b", "d", "e", "late"]
    assert {r.domain_sessionid: r.page_views for r in sessions.collect()} == {"s": 3, "u": 2}
    again = web_traffic.build_traffic(raw, root, 1)
    assert rows_of_spark(again) == rows_of_spark(found)


def test_sessions_are_repaired_without_reading_contexts_again(spark, monkeypatch):
    raw = spark.createDataFrame([view("a", 0, 0, "s"), view("b", 1, 1, "s")], COLUMNS).withColumn("v_tracker", F.lit(None).cast("string"))
    plans, roll_up = [], web_traffic.sessions_from_page_views

    def recorded(events):
        made = roll_up(events)
        plans.append(made._jdf.queryExecution().optimizedPlan().toString())
        return made

    monkeypatch.setattr(web_traffic, "sessions_from_page_views", recorded)
    found = web_traffic.build_traffic(raw, run_folder(spark, "traffic-test"), 1)
    assert [r.page_views for r in found.collect()] == [2]
    assert any("Relation" in p for p in plans)
    assert not any("from_json" in p for p in plans)


def test_a_failed_test_keeps_the_published_traffic(spark, monkeypatch):
    raw = spark.createDataFrame([view("a", 0, 0, "s"), view("b", 1, 1, "t")], COLUMNS).withColumn("v_tracker", F.lit(None).cast("string"))
    root = run_folder(spark, "traffic-test")
    web_traffic.build_traffic(raw.filter("event_id = 'a'"), root)
    before = web_traffic.TrafficTables(spark, root).published()

    def failing(*_):
        raise DataTestFailed("made up for the test")

    monkeypatch.setattr(web_traffic, "assert_key", failing)
    with pytest.raises(DataTestFailed):
        web_traffic.build_traffic(raw, root)
    assert web_traffic.TrafficTables(spark, root).published() == before
