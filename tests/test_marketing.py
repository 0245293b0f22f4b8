"""The marketing feed sends people once, and again when their record changes."""

from __future__ import annotations

from meridian.plans.marketing import send_changes
from meridian.session import run_folder
from meridian.sources.versioned import VersionedTable


def test_only_new_and_changed_people_are_sent(spark):
    def sent(*rows) -> set[tuple]:
        records = spark.createDataFrame(list(rows), "email_key string, country string, member_plans array<string>")
        return {r.email_key for r in send_changes(records, table).collect()}

    table = VersionedTable(spark, run_folder(spark, "feed-test"))
    first = [("a@x.io", "DE", ["free"]), ("b@x.io", None, []), ("c@x.io", "FR", ["free", "premium"])]
    assert sent(*first) == {"a@x.io", "b@x.io", "c@x.io"}
    assert sent(*first) == set()
    assert sent(("a@x.io", "DE", ["ultimate"]), first[1], ("d@x.io", "US", [])) == {"a@x.io", "d@x.io"}
    assert sent(*first) == {"a@x.io"}  # c was away for a run and has not changed since it was sent
