"""CI job totals, merge request assignments and streamed account changes."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from meridian.plans import development
from meridian.sources.tables import Tables
from meridian.streaming import clickstream as streams
from tests.test_corrected_jobs import table

AT = dt.datetime(2023, 5, 1)


def test_job_totals_match_a_plain_count(spark, small):
    t, expected = Tables(spark, small), defaultdict(lambda: [0, 0])
    newest = max(r[0] for r in t.namespace_extracts.select("uploaded_at").distinct().collect())
    namespaces = {r.namespace_id for r in t.namespace_extracts.filter(f"uploaded_at = timestamp'{newest}'").collect()}
    users = {r.user_id for r in t.users.collect()}
    for p in t.ci_pipelines.collect():
        for j in p.jobs:
            if j.started_at and j.finished_at:
                key = (
                    j.started_at.date().replace(day=1), p.namespace_id if p.namespace_id in namespaces else -1,
                    p.user_id if p.user_id in users else -1, -1 if j.runner_type is None else j.runner_id, j.runner_type == 1,
                )
                expected[key][0] += 1
                expected[key][1] += int((j.finished_at.replace(microsecond=0) - j.started_at.replace(microsecond=0)).total_seconds())
    found = {tuple(r)[:5]: list(r)[5:] for r in development.job_activity(spark, small).collect()}
    assert found == expected and found


def test_assignments(spark):
    # Invented notes and names.
    texts = ["assigned to @a, @b and unassigned @c", "unassigned @a", "Reassigned to @b @gone @b", "assigned to @a"]
    notes = [(i, 9 if i == 3 else 7, text, True, AT) for i, text in enumerate(texts)] + [(8, 7, "assigned to @a", False, AT)]
    items = table(spark, "work_items", {"work_item_id": 1, "item_type": "MergeRequest", "notes": notes})
    users = table(
        spark, "users", {"user_id": 1, "user_name": "a"}, {"user_id": 2, "user_name": "b", "user_state": "active"},
        {"user_id": 3, "user_name": "c", "user_state": "blocked"}, {"user_id": 9, "user_name": "d", "user_state": "blocked"},
    )
    found = development.assignments(items, users).select("note_id", "event", "event_user_id", "rank_in_event").collect()
    assert sorted(map(tuple, found)) == [
        (0, "assigned", 1, 0), (0, "assigned", 2, 1), (1, "unassigned", 1, 0), (2, "reassigned", 2, 0), (2, "reassigned", 2, 2),
    ]


def test_account_changes_do_not_depend_on_arrival(spark, small, tmp_path):
    changes = Tables(spark, small).account_changes
    latest = {}
    for r in changes.collect():
        if r.account_id not in latest or (r.changed_at, r.change_id) > (latest[r.account_id].changed_at, latest[r.account_id].change_id):
            latest[r.account_id] = r
    expected = sorted((r.account_id, r.account_name, r.change_id) for r in latest.values() if r.operation != "delete")
    whole = streams.stream_account_changes(spark, small).select("account_id", "account_name", "change_id")
    assert sorted(map(tuple, whole.collect())) == expected
    source = str(tmp_path / "feed")
    for part in (changes.filter("change_id % 2 = 1"), changes.filter("change_id % 3 <> 1"), changes.filter("change_id % 2 = 0")):
        part.write.mode("append").parquet(source)
        found = streams.run_account_changes(spark, source, str(tmp_path / "copy"))
    assert sorted(map(tuple, found.select("account_id", "account_name", "change_id").collect())) == expected
