"""Subscriptions find one deal each, namespaces their account, and records their person."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from meridian.operators.graph import linked_groups
from meridian.operators.matching import match_nearest
from meridian.plans import matching
from tests.conftest import sf_dir

DAY = dt.date(2023, 1, 1)
RECORDS = "id string, account_id long, `on` date"


def on(days: int) -> dt.date:
    return DAY + dt.timedelta(days=days)


def plain_match(left: list[tuple], right: list[tuple], within: int) -> set[tuple]:
    """Gaps of a greedy match that always takes the nearest free pair."""
    pairs = sorted((abs((a[2] - b[2]).days), a[0], b[0]) for a in left for b in right if a[1] == b[1] and abs((a[2] - b[2]).days) <= within)
    used, found = set(), set()
    for gap, a, b in pairs:
        if not {("l", a), ("r", b)} & used:
            used |= {("l", a), ("r", b)}
            found.add((a, b, gap))
    return found


def test_nearest_partners_equal_a_greedy_match(spark):
    draw = random.Random(4)
    # All distances between the two sides differ, so there is one right answer.
    left = [(f"s{i}", i % 2, on(3 * 4**i % 2003)) for i in range(12)]
    right = [(f"d{i}", i % 2, on(draw.randrange(2000))) for i in range(14)]
    gaps = Counter(abs((a[2] - b[2]).days) for a in left for b in right if a[1] == b[1])
    found = match_nearest(spark.createDataFrame(left, RECORDS), spark.createDataFrame(right, RECORDS), ["account_id"], 300).collect()
    expected = plain_match(left, right, 300)
    assert len({r.left_id for r in found}) == len({r.right_id for r in found}) == len(found)
    assert {tuple(r) for r in found if gaps[r.days] == 1} == {p for p in expected if gaps[p[2]] == 1}


def test_equal_records_are_matched_one_to_one(spark):
    left = spark.createDataFrame([(f"s{i}", 1, DAY) for i in range(6)], RECORDS)
    right = spark.createDataFrame([(f"d{i}", 1, DAY) for i in range(4)] + [("x", None, DAY), ("y", 1, None)], RECORDS)
    found = match_nearest(left, right, ["account_id"], 0).collect()
    assert len({r.left_id for r in found}) == 4 and {r.right_id for r in found} == {"d0", "d1", "d2", "d3"}


def test_two_versions_that_want_one_deal(spark):
    # Made up: both versions of subscription 1 start near deal A, whose amount fits the second one.
    money = Decimal
    versions = spark.createDataFrame(
        [
            (1, 1, "S-1", 7, on(0), on(365), on(0), money(100), money(100), money(100)),
            (1, 2, "S-1", 7, on(0), on(365), on(20), money(150), money(50), money(150)),
            (1, 3, "S-1", 7, on(0), on(365), on(300), money(150), money(0), money(150)),
            (2, 1, "S-2", 7, on(10), on(375), on(10), money(70), money(70), money(70)),
            (3, 1, "S-3", 8, on(0), on(365), on(0), money(70), money(70), money(70)),
        ],
        "subscription_id long, subscription_version int, subscription_name string, account_id long, term_start_date date, term_end_date date,"
        " started_on date, arr decimal(18,2), arr_change decimal(18,2), contract_value decimal(18,2)",
    )
    deals = spark.createDataFrame(
        [("A", 7, on(1), money(1), money(150)), ("B", 7, on(60), money(70), money(9)), ("C", 9, on(0), money(70), money(70))],
        "opportunity_id string, account_id long, close_date date, net_arr decimal(18,2), amount decimal(18,2)",
    )
    found = {(r.subscription_id, r.subscription_version): (r.opportunity_id, r.evidence, r.from_version) for r in matching.link_versions(versions, deals).collect()}
    assert found == {
        (1, 1): ("A", "later version", 2), (1, 2): ("A", "contract value", 2), (1, 3): ("A", "earlier version", 2),
        (2, 1): ("B", "ARR change", 1), (3, 1): (None, None, None),
    }


def test_every_version_has_at_most_one_deal(spark):
    rows = matching.link_subscriptions_to_deals(spark, sf_dir("sf0.1")).collect()
    assert len({(r.subscription_id, r.subscription_version) for r in rows}) == len(rows)
    direct = [r.opportunity_id for r in rows if r.days_apart is not None]
    assert direct and len(set(direct)) == len(direct)
    assert all((r.opportunity_id is None) == (r.evidence is None) for r in rows)


def test_account_scores_equal_a_plain_count(spark):
    draw = random.Random(1)
    people = [(n, u, draw.choice(matching.ROLES)) for n in range(8) for u in range(20) if draw.random() < 0.4]
    accounts = {u: draw.randrange(4) for u in range(20) if draw.random() < 0.7}
    found = matching.score_accounts(
        spark.createDataFrame(people, "top_namespace_id long, user_id long, role string"), spark.createDataFrame(list(accounts.items()), "user_id long, account_id long")
    ).collect()
    for row in found:
        own = [(u, role) for n, u, role in people if n == row.top_namespace_id]
        scores = {}
        for account in {accounts[u] for u, _ in own if u in accounts}:
            theirs = [(u, role) for u, role in own if accounts.get(u) == account]
            by_role = [sum(r == role for _, r in theirs) / max(1, sum(r == role for _, r in own)) for role in matching.ROLES]
            scores[account] = 50 * (len(theirs) / len(own) + sum(by_role) / 3)
        best = min(scores, key=lambda a: (-round(scores[a], 6), a))
        assert (row.account_id, row.candidates) == (best, len(scores)) and row.score == pytest.approx(scores[best], abs=1e-5)
    assert {r.top_namespace_id for r in found} == {n for n, u, _ in people if u in accounts}


def test_namespaces_find_accounts_on_the_tables(spark):
    rows = matching.match_namespaces_to_accounts(spark, sf_dir("sf0.1")).collect()
    assert rows and len({r.top_namespace_id for r in rows}) == len(rows)
    assert all(0 < r.score <= 100 for r in rows)


def test_long_chains_of_keys_make_one_group(spark):
    chain = [(n, f"k{n}") for n in range(300)] + [(n + 1, f"k{n}") for n in range(300)]
    others = [(1000, "a"), (1001, "a"), (1001, None), (None, "a"), (2000, "b")]
    found = {r.node: r.group for r in linked_groups(spark.createDataFrame(chain + others, "node long, key string"), "node", "key").collect()}
    assert found == {**{n: 0 for n in range(301)}, 1000: 1000, 1001: 1000, 2000: 2000}
