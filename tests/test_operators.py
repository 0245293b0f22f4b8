"""General operators on small made-up tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meridian.operators import relational as R


def d(day: int) -> dt.datetime:
    return dt.datetime(2023, 1, day)


def test_asof_join_takes_latest_at_or_before(spark):
    left = spark.createDataFrame([(1, d(5)), (1, d(10)), (2, d(3))], "k long, t timestamp")
    right = spark.createDataFrame([(1, d(1), "a"), (1, d(5), "b"), (1, d(11), "c")], "k long, t timestamp, v string")
    got = sorted((r.k, r.t.day, r.v) for r in R.asof_join(left, right, "k", "t", "t", ["v"]).collect())
    assert got == [(1, 5, "b"), (1, 10, "b"), (2, 3, None)]


def test_intersect_intervals_keeps_overlaps_only(spark):
    a = spark.createDataFrame([(1, d(1), d(10)), (1, d(20), None)], "k long, valid_from timestamp, valid_to timestamp")
    b = spark.createDataFrame([(1, d(5), d(25)), (2, d(1), None)], "k long, valid_from timestamp, valid_to timestamp")
    got = sorted((r.valid_from.day, r.valid_to.day) for r in R.intersect_intervals(a, b, "k").collect())
    assert got == [(5, 10), (20, 25)]


def test_match_any_key_prefers_earlier_keys(spark):
    people = spark.createDataFrame([(1, "a@x", "u1"), (2, None, "u2"), (3, "c@x", None)], "id long, email string, login string")
    accounts = spark.createDataFrame([("a@x", "u9", 10), ("b@x", "u1", 11), ("z", "u2", 12)], "email string, login string, acct long")
    keyed = accounts.select(F.col("email").alias("e"), F.col("login").alias("l"), "acct")
    got = R.match_any_key(people, keyed, [("email", "e"), ("login", "l")], "id", ["acct"])
    assert sorted((r.id, r.acct) for r in got.collect()) == [(1, 10), (2, 12), (3, None)]


def test_breakouts_one_pass(spark):
    df = spark.createDataFrame([("x", "p", 1), ("x", "q", 2), ("y", "p", 3)], "a string, b string, n long")
    got = R.breakouts(df, {"by_a": ["a"], "by_b": ["b"], "total": []}, [F.sum("n").alias("n")])
    rows = sorted((r.breakout, r.a, r.b, r.n) for r in got.collect())
    assert rows == [("by_a", "x", None, 3), ("by_a", "y", None, 3), ("by_b", None, "p", 4), ("by_b", None, "q", 2), ("total", None, None, 6)]


def test_fill_top_share_and_distinct(spark):
    df = spark.createDataFrame([(1, 1, "a", 2), (1, 2, None, 2), (1, 3, "b", 4), (2, 1, None, 0)], "k long, o long, v string, n long")
    assert [r.v for r in R.fill(df, ["k"], "o", ["v"]).orderBy("k", "o").collect()] == ["a", "a", "b", None]
    assert [r.v for r in R.fill(df, ["k"], "o", ["v"], "backward").orderBy("k", "o").collect()] == ["a", "b", "b", None]
    assert [r.o for r in R.top_per_group(df, ["k"], [F.col("o").desc()]).orderBy("k").collect()] == [3, 1]
    shares = {(r.k, r.o): r.share for r in R.share_of_total(df, ["k"], "n").collect()}
    assert shares[(1, 3)] == 0.5 and shares[(2, 1)] is None
    assert {r.k: r.nv for r in R.distinct_per_group(df, ["k"], "v", "nv").collect()} == {1: 2, 2: 0}
