"""Hand-calculated results of finance, sales and storage jobs, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meridian.plans import clickstream, namespaces, people, planning, subscriptions, usage
from meridian.sources.incremental import extract_window
from meridian.sources.tables import SCHEMAS, Tables
from meridian.sources.versioned import VersionedTable
from meridian.streaming import clickstream as streams

DAY = dt.date


def table(spark, name, *rows, **common):
    """Rows of a raw table; columns that are not given are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple((common | row).get(f.name) for f in schema.fields) for row in rows], schema)


def charges(spark, *rows):
    return table(
        spark, "charges", *rows, charge_id=1, charge_number="C", subscription_id=1, subscription_name="S", subscription_version=1,
        subscription_status="Active", account_id=1, product_name="Team", rate_plan_name="P", charge_type="Recurring", tier_rank=1,
        effective_start_date=DAY(2022, 3, 1), effective_end_date=DAY(2024, 3, 1), mrr=Decimal(100), quantity=10,
        term_start_date=DAY(2022, 3, 1), term_end_date=DAY(2024, 3, 1), updated_at=dt.datetime(2022, 3, 1),
    )


def test_every_renewal_date_offers_the_whole_arr_and_drafts_none(spark):
    rows = charges(spark, {}, {"subscription_name": "D", "subscription_status": "Draft"})
    found = subscriptions.renewals_due(rows).orderBy("renewal_date").collect()
    assert [(r.subscription_name, r.renewal_date, r.arr_up_for_renewal) for r in found] == [
        ("S", DAY(2023, 3, 1), 1200), ("S", DAY(2024, 3, 1), 1200),
    ]


def test_discounts_count_all_charges_of_the_latest_version(spark):
    rows = charges(spark, {"mrr": Decimal(999)}, {"subscription_version": 2}, {"subscription_version": 2, "charge_id": 2, "mrr": Decimal(50)})
    (found,) = subscriptions.discounts(rows, table(spark, "ledger_lines")).collect()
    assert (found.arr, found.seats, found.arr_per_seat) == (1800, 20, 90)


@pytest.mark.parametrize(
    ("later", "kind", "cause"),
    [
        ({"quantity": 20, "mrr": Decimal(200)}, "Upgraded", "seats"),
        ({"mrr": Decimal(80)}, "Downgraded", "price"),
        ({"quantity": 5, "mrr": Decimal(60)}, "Downgraded", "mixed"),
        ({"product_name": "Enterprise", "mrr": Decimal(300)}, "Upgraded", "product"),
        ({}, "Maintained", None),
    ],
)
def test_retention_effects(spark, later, kind, cause):
    rows = charges(
        spark, {"effective_end_date": DAY(2023, 3, 1)}, {"effective_start_date": DAY(2023, 3, 1), "charge_id": 2, **later}
    )
    found = subscriptions.retention_labels(rows, "2024-02-01").filter("original_month = '2022-03-01'").first()
    assert (found.retention_type, found.cause) == (kind, cause)
    assert found.seats_effect + found.price_effect + found.product_effect == found.new_mrr - found.original_mrr


def lines(spark, *rows):
    return table(
        spark, "ledger_lines", *rows, line_id=1, transaction_id=1, transaction_type="Invoice", transaction_date=DAY(2023, 1, 5),
        posting_period=DAY(2023, 1, 1), account_number=1100, account_name="A", account_type="AcctRec", subsidiary_id=2, entity_id=1,
        amount=Decimal(500), currency="EUR", exchange_rate=Decimal(1), is_reversal=False,
    )


def test_invoices_match_deals_by_value_only(spark):
    deal = {"snapshot_date": DAY(2023, 2, 1), "stage_name": "Closed Won", "account_id": 1, "created_date": DAY(2022, 1, 1), "owner_id": 1}
    deals = table(
        spark, "deal_snapshots",
        {**deal, "opportunity_id": "a", "amount": Decimal(500), "net_arr": Decimal(1), "close_date": DAY(2023, 1, 1)},
        {**deal, "opportunity_id": "b", "amount": Decimal(9), "net_arr": Decimal(70), "close_date": DAY(2023, 1, 1)},
        order_type="1. New", deal_path="Web", forecast_category="x",
    )
    invoices = lines(spark, {}, {"transaction_id": 2, "amount": Decimal(70)}, {"transaction_id": 3, "amount": Decimal(33)})
    found = subscriptions.booking_matches(invoices, deals).orderBy("transaction_id").collect()
    assert [(r.opportunity_id, r.match_type) for r in found] == [("a", "invoice_amount"), ("b", "contract_value_change"), (None, None)]


def test_forward_pipeline_of_a_quarter_that_starts_between_snapshots(spark):
    deal = {"opportunity_id": "a", "account_id": 1, "owner_id": 1, "created_date": DAY(2022, 1, 1), "sales_segment": "SMB", "net_arr": Decimal(40)}
    deals = table(
        spark, "deal_snapshots",
        {**deal, "snapshot_date": DAY(2023, 4, 27), "stage_name": "3-Proposal", "close_date": DAY(2023, 6, 1)},
        {**deal, "snapshot_date": DAY(2023, 5, 4), "stage_name": "Closed Won", "close_date": DAY(2023, 5, 3)},
        order_type="1. New", deal_path="Web", forecast_category="x",
    )
    targets = spark.createDataFrame([], "month date, sales_segment string, target decimal(18,2)")
    found = planning.attainment(deals, table(spark, "contacts"), targets).collect()
    assert {(r.fiscal_quarter, r.sales_segment, r.forward_pipeline) for r in found} == {("FY24-Q2", "SMB", 40), ("FY24-Q2", "Total", 40)}


def test_a_stop_while_publishing_leaves_the_last_version(spark, tmp_path, monkeypatch):
    store = VersionedTable(spark, str(tmp_path / "t"))
    store.publish(store.write(spark.range(1)), cursor="one")
    version = store.write(spark.range(2))
    with monkeypatch.context() as m:
        m.setattr(store.fs, "_path", lambda path: (_ for _ in ()).throw(OSError("stopped")) if "_tmp_" in path else type(store.fs)._path(store.fs, path))
        with pytest.raises(OSError, match="stopped"):
            store.publish(version)
    assert store.read().count() == 1 and store.cursor() == "one"
    store.publish(version)
    assert store.read().count() == 2 and store.cursor() is None


def test_a_corrected_month_replaces_both_outputs(spark, tiny, tmp_path):
    raw = Tables(spark, tiny).raw_events
    bad = raw.withColumn("dvce_created_tstamp", F.lit(" "))
    assert clickstream.write_clean_events(spark, bad, str(tmp_path)).count() == 0
    fixed = clickstream.write_clean_events(spark, raw, str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/events")
    assert fixed.count() == stored.filter("status = 'clean'").count() > 0
    assert stored.count() == stored.select("event_id").distinct().count()


def test_erasure_reports_versions_of_earlier_runs(spark, tiny, tmp_path):
    t = Tables(spark, tiny)
    people_store, touches = str(tmp_path / "contacts"), str(tmp_path / "touchpoints")
    for path, rows in ((people_store, t.contacts), (touches, t.touchpoints)):
        earlier = VersionedTable(spark, path)
        earlier.publish(earlier.write(rows))
    wanted = t.contacts.filter("email IS NOT NULL").limit(1).select(people.email_hash().alias("email_hash"))
    wanted = spark.createDataFrame(wanted.collect(), wanted.schema)
    left, report = people.erase(spark, VersionedTable(spark, people_store), VersionedTable(spark, touches), wanted)
    assert left.join(wanted, people.email_hash() == F.col("email_hash")).count() == 0
    found = {r.table_name: r for r in report.collect()}
    assert found["contacts"].rows_removed > 0 and found["contacts"].versions_to_delete == ["v000001"]


def test_streams_read_a_table_stored_as_a_folder(spark, tiny, tmp_path):
    Tables(spark, tiny).raw_events.repartition(3).write.parquet(str(tmp_path / "raw_events.parquet"))
    for job in (streams.stream_dedupe_page_views, streams.stream_event_activity, streams.stream_sessions):
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = sorted(map(str, job(spark, str(tmp_path)).drop("event_id", "collector_tstamp", "derived_tstamp", "page_url", "domain_sessionid").collect()))
        assert found and found == sorted(map(str, job(spark, tiny).drop("event_id", "collector_tstamp", "derived_tstamp", "page_url", "domain_sessionid").collect()))


def test_payloads_are_read_and_parsed_once(spark, tiny):
    flat, _ = usage.flatten_payloads(Tables(spark, tiny).pings)
    plan = flat._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1 and plan.count("Generate") == 1


@pytest.fixture(params=["America/New_York", "Asia/Tokyo"])
def elsewhere(request, monkeypatch):
    """The driver's machine in another time zone; the session stays in UTC."""
    monkeypatch.setenv("TZ", request.param)
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def history_of(spark, tiny):
    df = namespaces.namespace_snapshot_merge(spark, tiny)
    return sorted(map(tuple, df.select(*[F.col(c).cast("string") for c in df.columns]).collect()), key=repr)


@pytest.fixture(scope="module")
def history_in_utc(spark, tiny):
    return history_of(spark, tiny)


def test_histories_do_not_depend_on_the_drivers_zone(spark, tiny, history_in_utc, elsewhere):
    assert history_of(spark, tiny) == history_in_utc


def test_extract_windows_do_not_depend_on_the_drivers_zone(spark, elsewhere):
    target = spark.sql("SELECT TIMESTAMP '2023-03-12 12:00:00' AS updated_at")
    as_of = dt.datetime(2023, 3, 12, 13)
    assert extract_window(target, "updated_at", as_of) == (dt.datetime(2023, 3, 12, 11, 30), as_of)


def test_future_billings_count_the_months_left_of_the_last_segment(spark):
    base = dict(subscription_status="Active", charge_type="Recurring", product_name="Premium", quantity=1)
    rows = [
        dict(base, charge_id=1, charge_number="a", subscription_version=1, mrr=Decimal(10), effective_start_date=DAY(2023, 1, 1), effective_end_date=DAY(2024, 1, 1)),
        dict(base, charge_id=2, charge_number="a", subscription_version=2, mrr=Decimal(20), effective_start_date=DAY(2023, 6, 1), effective_end_date=DAY(2024, 5, 15)),
        dict(base, charge_id=3, charge_number="b", subscription_version=1, mrr=Decimal(7), effective_start_date=DAY(2024, 4, 1), term_end_date=DAY(2024, 7, 1)),
        dict(base, charge_id=4, charge_number="c", subscription_version=1, mrr=Decimal(5), effective_start_date=DAY(2023, 1, 1)),
        dict(base, charge_id=5, charge_number="d", subscription_version=1, mrr=Decimal(5), effective_start_date=DAY(2023, 1, 1), effective_end_date=DAY(2025, 1, 1), subscription_status="Cancelled"),
    ]
    fields = SCHEMAS["charges"].fieldNames()
    charges = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS["charges"])
    found = {r.charge_id: r.future_billings for r in subscriptions.charge_segment_deltas(charges, DAY(2024, 1, 31)).collect()}
    # a: February to April; b: April to June; c has no end; d is cancelled.
    assert found == {1: 0, 2: 60, 3: 21, 4: 0, 5: 0}
