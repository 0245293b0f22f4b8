"""Laws the jobs promise, checked on the test tables and on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from meridian.functions.crm import id18
from meridian.operators.graph import resolve_paths
from meridian.operators.history import snapshot_history_batch
from meridian.plans import clickstream, namespaces, revenue, subscriptions, support
from meridian.sources.tables import SCHEMAS, Tables
from meridian.sources.versioned import VersionedTable

UTC = dt.timezone.utc


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_movement_months_sum_to_total_change(spark, small):
    summary = revenue.revenue_build_run(spark, small)
    movement = revenue.arr_movement(spark, small)
    totals = movement.groupBy("arr_month").agg(F.sum("arr").alias("total"))
    prev = totals.select(F.add_months("arr_month", 1).alias("arr_month"), F.col("total").alias("prev"))
    by_month = summary.groupBy("arr_month").agg(F.sum("delta_arr").alias("delta"))
    check = by_month.join(totals, "arr_month").join(prev, "arr_month", "left").filter(
        F.col("delta") != F.col("total") - F.coalesce("prev", F.lit(0))
    )
    assert check.count() == 0


def test_churn_then_return_is_expansion(spark):
    # Made-up charges: one account, revenue Jan-Feb, a gap in March, back in April.
    base = dict(
        charge_number="C-1", subscription_id=1, subscription_name="S-1", subscription_version=1,
        subscription_status="Active", account_id=7, product_name="Cloud - Team", rate_plan_name="p",
        charge_type="Recurring", tier_rank=1, quantity=5, term_start_date=dt.date(2023, 1, 1),
        term_end_date=dt.date(2024, 1, 1), renewal_subscription_names=None,
        updated_at=dt.datetime(2023, 1, 1, tzinfo=UTC),
    )
    data = [
        dict(charge_id=1, effective_start_date=dt.date(2023, 1, 1), effective_end_date=dt.date(2023, 3, 1), mrr=Decimal("10.00"), **base),
        dict(charge_id=2, effective_start_date=dt.date(2023, 4, 1), effective_end_date=dt.date(2023, 5, 1), mrr=Decimal("20.00"), **base),
    ]
    names = [f.name for f in SCHEMAS["charges"].fields]
    charges = spark.createDataFrame([tuple(d[n] for n in names) for d in data], SCHEMAS["charges"])
    accounts = spark.createDataFrame([], SCHEMAS["accounts"])
    mart = revenue.build_arr_mart(revenue.expand_monthly_revenue(charges, "2024-02-01"), accounts)
    got = {r.arr_month.month: r.type_of_arr_change for r in revenue.build_arr_movement(mart).collect()}
    assert got == {1: "New", 2: "No Impact", 3: "Churn", 4: "Expansion", 5: "Churn"}


def test_clean_events_drop_every_copy_of_a_repeated_id(spark):
    # Made-up tracker rows: 'a' is sent twice, 'b' once with an unparseable device time, 'c' is fine.
    fields = SCHEMAS["raw_events"]
    ts = dt.datetime(2023, 1, 5, tzinfo=UTC)
    def ev(i, dvce="2023-01-05 00:00:00.000"):
        return {f.name: None for f in fields.fields} | dict(
            event_id=i, app_id="web-app", v_tracker="js-1", collector_tstamp=ts, derived_tstamp=ts,
            dvce_created_tstamp=dvce, event="page_view", domain_userid="u", domain_sessionid="s", page_url="https://x/",
        )
    raw = spark.createDataFrame([ev("a"), ev("a"), ev("b", "0000-00-00 00:00:00"), ev("c")], fields)
    good, bad = clickstream.split_raw_events(raw)
    assert [r.event_id for r in good.collect()] == ["c"]
    assert [(r.event_id, r.quarantine_reason) for r in bad.collect()] == [("b", "unparseable_device_time")]


def test_page_dimension_cleans_paths(spark):
    urls = spark.createDataFrame(
        [("https://App.Example.com/g12/p34/-/issues/56?utm_source=a&utm_source=b#frag",), ("https://x.org/",), ("https://x.org",)],
        "page_url string",
    )
    got = {r.page_url: r for r in clickstream.page_dimension_rows(urls).collect()}
    first = got["https://App.Example.com/g12/p34/-/issues/56?utm_source=a&utm_source=b#frag"]
    assert (first.host, first.clean_path, first.path_group_1, first.path_group_2, first.utm_source, first.utm_medium) == (
        "app.example.com", "/g:id/p:id/-/issues/:id", "g:id", "p:id", "a", None,
    )
    assert got["https://x.org/"].clean_path == "/"


def test_rolling_distinct_matches_brute_force(spark, small):
    events = clickstream.with_contexts(clickstream.clean_events(Tables(spark, small).raw_events))
    fast = {r.activity_date: (r.daily_users, r.rolling_28d_users) for r in clickstream.rolling_active_rows(events).collect()}
    ud = {(r.u, r.d) for r in clickstream.production_user_events(events).select(
        F.col("pseudonymous_user_id").alias("u"), F.to_date("derived_tstamp").alias("d")).collect()}
    for day, (daily, rolling) in list(fast.items())[::37]:
        want_daily = len({u for u, d in ud if d == day})
        want_rolling = len({u for u, d in ud if day - dt.timedelta(days=27) <= d <= day})
        assert (daily, rolling) == (want_daily, want_rolling)


def test_approximate_rolling_cookies_within_error(spark, small):
    raw = Tables(spark, small).raw_events
    approx = clickstream.approx_rolling_cookies(raw)
    per_day = raw.filter(F.col("app_id").isNotNull()).select("app_id", "domain_userid", F.to_date("derived_tstamp").alias("d"))
    exact = clickstream.rolling_distinct(per_day, "domain_userid", "d", keys=["app_id"]).select(
        "app_id", F.col("day").alias("activity_date"), F.col("rolling").alias("exact")
    )
    j = approx.join(exact, ["app_id", "activity_date"]).collect()
    assert j and all(
        (r.approx_cookies_28d == r.exact) if r.exact < 100 else abs(r.approx_cookies_28d - r.exact) <= 0.1 * r.exact for r in j
    )


def test_id18_round_trip(spark):
    ids = spark.createDataFrame([("006000000Yvcn4z",), ("001AbCdEfGhIjKl",), ("0060000007djKziAAE",), ("abc",)], "raw string")
    out = {r.raw: r.id for r in ids.select("raw", id18(F.col("raw")).alias("id")).collect()}
    assert out["006000000Yvcn4z"] == "006000000Yvcn4zAQA"
    assert out["001AbCdEfGhIjKl"][:15] == "001AbCdEfGhIjKl"
    assert out["0060000007djKziAAE"] == "0060000007djKziAAE" and out["abc"] == "abc"


def test_forest_with_cycle_and_missing_parent(spark):
    nodes = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 5), (7, 5)], "id long, parent long"
    )
    got = {r.id: (r.root, list(r.path), r.in_cycle, r.parent_missing) for r in resolve_paths(nodes, "id", "parent").collect()}
    assert got[3] == (1, [1, 2, 3], False, False)
    assert got[4] == (4, [4], False, True)
    assert got[5] == (6, [6, 5], True, False)
    assert got[7] == (6, [6, 5, 7], True, False)


def test_lineage_laws(spark, small):
    lin = {r.namespace_id: r for r in namespaces.namespace_lineage(spark, small).collect()}
    latest = {r.namespace_id: r.parent_id for r in namespaces.latest_namespaces(Tables(spark, small).namespace_extracts).collect()}
    for ns, r in lin.items():
        parent = latest[ns]
        if r.in_cycle or parent is None or parent not in lin:
            continue
        assert list(r.lineage) == list(lin[parent].lineage) + [ns]


def test_snapshot_merge_matches_one_pass_history_and_replays_cleanly(spark, small, tmp_path):
    extracts = Tables(spark, small).namespace_extracts
    table = VersionedTable(spark, str(tmp_path / "hist"))
    merged = namespaces.apply_extracts(spark, extracts, table)
    deduped = namespaces.dedupe_per_extract(extracts, "namespace_id", "uploaded_at", namespaces.merge_dedupe_order())
    batch = snapshot_history_batch(deduped, "namespace_id", "uploaded_at", namespaces.CHECK_COLUMNS)
    assert rows(merged) == rows(batch.select(*namespaces.MERGE_COLUMNS))
    again = namespaces.apply_extracts(spark, extracts, table)
    assert rows(again) == rows(merged)


def test_account_merges_follow_chains(spark, odd):
    out = subscriptions.resolve_account_merges(spark, odd)
    assert out.filter((F.col("hops") == 0) & F.col("is_merged")).count() == 0
    assert out.count() == Tables(spark, odd).accounts.count()


def test_sla_weekend_allowance(spark):
    # Made-up tickets: high priority opened on a Friday after 20:00 UTC and on a Tuesday.
    audits = "array<struct<audit_at:timestamp,field:string,old_value:string,new_value:string>>"
    friday = dt.datetime(2023, 3, 3, 21, 0, tzinfo=UTC)
    tuesday = dt.datetime(2023, 3, 7, 9, 0, tzinfo=UTC)
    t = spark.createDataFrame(
        [(1, friday, "high", 300, []), (2, tuesday, "high", 300, []), (3, tuesday, "low", 100, [(tuesday, "priority", None, "urgent")])],
        f"ticket_id long, created_at timestamp, priority string, first_reply_minutes int, audits {audits}",
    )
    got = {r.ticket_id: (r.priority_at_reply, r.target_minutes, r.sla_met) for r in support.sla_rows(t).collect()}
    assert got == {1: ("high", 240 + 2880, True), 2: ("high", 240, False), 3: ("urgent", 30, False)}


def test_checksums_equal_python_crc32(spark, odd):
    import zlib

    from meridian.plans import people

    contacts = Tables(spark, odd).contacts
    got = {r.record_id: r.checksum for r in people.checksum_rows(spark, odd).collect()}
    for r in contacts.collect():
        text = "|".join("" if v is None else v for v in (r.email, r.first_name, r.last_name, r.country))
        assert got[r.record_id] == zlib.crc32(text.encode("utf-8"))


def test_flattened_payloads_equal_python_walk(spark, odd):
    import json

    from meridian.plans import usage

    def leaves(doc, prefix="", depth=1):
        for k, v in doc.items():
            path = f"{prefix}.{k}" if prefix else k
            if isinstance(v, dict):
                if depth < usage.MAX_DEPTH:
                    yield from leaves(v, path, depth + 1)
            else:
                is_int = isinstance(v, int) and not isinstance(v, bool)
                yield path, (0 if v == -1 else v) if is_int else None, is_int and v == -1

    want = set()
    for r in Tables(spark, odd).pings.select("ping_id", "stats_payload").collect():
        try:
            doc = json.loads(r.stats_payload)
        except (TypeError, ValueError):
            continue
        if isinstance(doc, dict):
            want |= {(r.ping_id, p, v, t) for p, v, t in leaves(doc)}
    flat, _invalid = usage.flatten_payloads(Tables(spark, odd).pings)
    got = {(r.ping_id, r.metric_path, r.metric_value, r.is_timed_out) for r in flat.collect()}
    assert got == want
