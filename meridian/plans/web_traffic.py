"""Daily build of web traffic: collected events, the sessions they make up, and the traffic of each day.

Events are loaded in the order of their collection dates. Each load repairs what its events touch: an event id
that comes again takes its earlier copy out of the clean events, and a late event changes the session it belongs
to. Only the months that hold such events or sessions are written again. Progress is kept after every load, so a
stopped build goes on from there. Readers follow a pointer that moves once everything is loaded and tested.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.calendar import collected_time, instant, month_start
from meridian.functions.events import context_entries, context_entry
from meridian.operators.checks import assert_key
from meridian.plans.clickstream import CLEAN_COLUMNS, quarantine_reason, sessions_from_page_views, tracked_events
from meridian.session import run_folder, use_utc
from meridian.sources.monthly import MonthlyTable
from meridian.sources.tables import SCHEMAS, Tables
from meridian.sources.versioned import HadoopFS

#: Collection dates that one load takes if many are waiting. The tables are the same for any number.
DAYS_PER_LOAD = 366
#: The folder of rows without a time.
NO_MONTH = dt.date(1900, 1, 1)
#: What sessions are made from. The page view id is read from the contexts once, when an event is loaded.
VIEW_COLUMNS = ["event_id", "event", "derived_tstamp", "domain_userid", "domain_sessionid", "page_url", "page_view_id"]


def _month(time: str) -> Column:
    return F.coalesce(month_start(time), F.lit(NO_MONTH)).alias("stored_month")


def _months(rows: DataFrame) -> set[str]:
    return {r[0].isoformat() for r in rows.select("stored_month").distinct().collect()}


def daily_traffic(sessions: DataFrame) -> DataFrame:
    """Sessions, visitors, page views and engagement by the date on which a session starts.

    A visitor is new on the date of their first session. Sessions without a cookie count, but not as visitors.
    """
    days = sessions.withColumn("traffic_date", F.to_date("session_start"))
    first = days.filter("domain_userid IS NOT NULL").groupBy("domain_userid").agg(F.min("traffic_date").alias("traffic_date"))
    new = first.groupBy("traffic_date").agg(F.count("*").alias("new_visitors"))
    totals = days.groupBy("traffic_date").agg(
        F.count("*").alias("sessions"),
        F.count_distinct("domain_userid").alias("visitors"),
        F.sum("page_views").alias("page_views"),
        F.count_if(F.col("page_views") == 1).alias("bounced_sessions"),
        F.sum("engaged_seconds").alias("engaged_seconds"),
    )
    return totals.join(new, "traffic_date", "left").select(
        "traffic_date", "sessions", "visitors", F.coalesce("new_visitors", F.lit(0)).alias("new_visitors"), "page_views", "bounced_sessions",
        "engaged_seconds",
    )


class TrafficTables:
    """Events, sessions and daily traffic below ``root``.

    Events keep a ``status``: clean, quarantine (with a ``quarantine_reason``) or repeated, for every copy of an
    id that came more than once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.fs = spark, root.rstrip("/"), HadoopFS(spark)
        self.event_table = MonthlyTable(spark, f"{self.root}/events", "stored_month")
        self.session_table = MonthlyTable(spark, f"{self.root}/sessions", "stored_month")

    def progress(self) -> dict:
        """The last date loaded and the version of each month after that load."""
        return json.loads(self.fs.read_pointer(f"{self.root}/loads") or '{"loaded_to": null, "events": {}, "sessions": {}}')

    def load(self, raw: DataFrame, until: dt.date) -> None:
        """Load the events collected after the last load, up to the end of ``until``.

        Events without a collection time belong to the first load.
        """
        state = self.progress()
        end = instant(dt.datetime.combine(until, dt.time()) + dt.timedelta(days=1))
        waiting = F.col("collector_tstamp") < end
        if state["loaded_to"]:
            after = dt.datetime.combine(dt.date.fromisoformat(state["loaded_to"]), dt.time()) + dt.timedelta(days=1)
            waiting &= F.col("collector_tstamp") >= instant(after)
        else:
            waiting |= F.col("collector_tstamp").isNull()
        new = tracked_events(raw.filter(waiting)).withColumns(
            {"event_month": month_start("derived_tstamp"), "quarantine_reason": quarantine_reason(), "stored_month": _month("derived_tstamp")}
        )
        page_view_id = context_entry(context_entries("contexts"), "/web_page/")["id"].alias("page_view_id")
        new = new.select(*CLEAN_COLUMNS, page_view_id, "quarantine_reason", "stored_month")
        found = new.groupBy("stored_month").agg(F.count("*"), F.sum(F.xxhash64(*CLEAN_COLUMNS).cast("decimal(38,0)"))).collect()
        if found:
            version = f"{until}-views-{sum(r[1] for r in found)}x{sum(int(r[2]) for r in found)}"
            self._merge(new, {r[0].isoformat() for r in found}, version, state)
        state["loaded_to"] = until.isoformat()
        self.fs.add_pointer(f"{self.root}/loads", json.dumps(state))

    def _merge(self, new: DataFrame, months: set[str], version: str, state: dict) -> None:
        like = new.withColumn("status", F.lit(""))
        stored = self.event_table.read(state["events"], like)
        counts = new.groupBy(F.col("event_id").alias("id")).agg(F.count("*").alias("copies"))
        same = F.col("event_id").eqNullSafe(F.col("id"))
        # Only ids are compared with the whole history; those that come again are few.
        again = stored.select("event_id", "domain_sessionid", "stored_month").join(counts, same, "left_semi").checkpoint()
        # Read back from files, their size is known: while it is small, whole events need not be shuffled to meet them.
        repeated = self._stored(counts.filter("copies > 1").select("id").union(again.select("event_id")).distinct())
        months = months | _months(again)

        old = self.event_table.read({m: v for m, v in state["events"].items() if m in months}, like)
        rows = old.unionByName(like).join(
            repeated.select(F.col("id").alias("id_again"), F.lit(True).alias("is_again")), F.col("event_id").eqNullSafe(F.col("id_again")), "left"
        )
        status = F.when(F.col("is_again") | (F.col("status") == "repeated"), "repeated").when(F.col("quarantine_reason").isNotNull(), "quarantine")
        rows = rows.withColumn("status", status.otherwise("clean")).select(*like.columns)
        wanted = dict.fromkeys(months, version)
        self.event_table.add(rows, wanted)
        state["events"] |= wanted

        touched = new.select("domain_sessionid").union(again.select("domain_sessionid")).distinct()
        self._repair_sessions(self._stored(touched.withColumnRenamed("domain_sessionid", "touched")), months, version, state)

    def _stored(self, rows: DataFrame) -> DataFrame:
        path = f"{self.root}/found/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _repair_sessions(self, touched: DataFrame, event_months: set[str], version: str, state: dict) -> None:
        """Make the touched sessions anew from their events, which lie in ``event_months`` or where the sessions were before."""
        in_touched = F.col("domain_sessionid").eqNullSafe(F.col("touched"))
        like = sessions_from_page_views(self._stored_events({})).withColumn("stored_month", _month("session_start"))
        before = self.session_table.read(state["sessions"], like).join(touched, in_touched, "left_semi")
        spans = F.explode(F.sequence(month_start("session_start"), month_start("session_end"), F.expr("INTERVAL 1 MONTH")))
        spans = before.select("stored_month", spans.alias("month")).distinct().collect()
        needed = event_months | {NO_MONTH.isoformat()} | {r[1].isoformat() for r in spans}
        views = self._stored_events({m: v for m, v in state["events"].items() if m in needed}).select(*VIEW_COLUMNS)
        views = views.filter("page_view_id IS NOT NULL").join(touched, in_touched, "left_semi")
        made = sessions_from_page_views(views)
        made = made.withColumn("stored_month", _month("session_start")).checkpoint()

        months = _months(made) | _months(before)
        kept = self.session_table.read({m: v for m, v in state["sessions"].items() if m in months}, like).join(touched, in_touched, "left_anti")
        rows = kept.unionByName(made)
        left = _months(rows)  # a month may lose its only session to another one
        self.session_table.add(rows, dict.fromkeys(left, version))
        state["sessions"] = {m: v for m, v in state["sessions"].items() if m not in months} | dict.fromkeys(left, version)

    def _stored_events(self, months: dict[str, str], status: str = "clean") -> DataFrame:
        like = self.spark.createDataFrame([], SCHEMAS["raw_events"]).withColumns(
            {"event_month": F.lit(None).cast("date"), "stored_month": F.lit(NO_MONTH)} | {c: F.lit("") for c in ("page_view_id", "quarantine_reason", "status")}
        )
        like = like.select(*CLEAN_COLUMNS, "page_view_id", "quarantine_reason", "stored_month", "status")
        return self.event_table.read(months, like).filter(F.col("status") == status)

    def events(self, state: dict, status: str = "clean") -> DataFrame:
        """The stored events of one status."""
        found = self._stored_events(state["events"], status)
        return found.select(*CLEAN_COLUMNS, *(["quarantine_reason"] if status == "quarantine" else []))

    def sessions(self, state: dict) -> DataFrame:
        """The stored sessions."""
        like = sessions_from_page_views(self._stored_events({})).withColumn("stored_month", _month("session_start"))
        return self.session_table.read(state["sessions"], like).drop("stored_month")

    def publish(self) -> None:
        """Test what is loaded, then let readers see its sessions and daily traffic together."""
        state = self.progress()
        sessions = self.sessions(state)
        assert_key(self.events(state).filter("event_id IS NOT NULL"), ["event_id"], "clean events")
        assert_key(sessions.filter("domain_sessionid IS NOT NULL"), ["domain_sessionid"], "sessions")
        state["traffic"] = f"{self.root}/traffic/{uuid.uuid4().hex}"
        daily_traffic(sessions).write.parquet(state["traffic"])
        self.fs.add_pointer(self.root, json.dumps(state))

    def published(self) -> dict | None:
        """The state that readers see: pass it to ``events`` and ``sessions``; ``traffic`` names the folder of daily traffic."""
        return json.loads(self.fs.read_pointer(self.root) or "null")


def build_traffic(raw: DataFrame, root: str, days_per_load: int = DAYS_PER_LOAD) -> DataFrame:
    """Load all collection dates that are waiting, publish the tables below ``root`` and return the daily traffic."""
    spark = raw.sparkSession
    tables = TrafficTables(spark, root)
    first, last = (collected_time(x) for x in raw.agg(F.min("collector_tstamp"), F.max("collector_tstamp")).first())
    last = last or dt.datetime.combine(NO_MONTH, dt.time())
    loaded = tables.progress()["loaded_to"]
    day = dt.date.fromisoformat(loaded) if loaded else (first or last).date() - dt.timedelta(days=1)
    while day < last.date():
        day = min(day + dt.timedelta(days=days_per_load), last.date())
        tables.load(raw, day)
    tables.publish()
    return spark.read.parquet(tables.published()["traffic"])


def web_traffic_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, visitors and page views per day, from events loaded by collection date and repaired as late ones arrive."""
    use_utc(spark)
    return build_traffic(Tables(spark, data_dir).raw_events, run_folder(spark, "web_traffic"))
