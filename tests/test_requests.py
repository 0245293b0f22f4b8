"""Customer requests share exactly the revenue behind them."""

from __future__ import annotations

import pytest

from meridian.plans.requests import request_scores

LINKS = "work_item_id long, account_id long, opportunity_id string, weight int, priority double, net_arr double"


def test_shares_add_up_to_the_revenue_behind_them(spark):
    # Made-up requests: account 1 asks for three issues, two of them for the same deal; account 2 has no ARR.
    links = [
        (10, 1, "deal", 2, 3.0, 100.0), (11, 1, "deal", 0, 1.0, 100.0), (12, 1, None, None, 5.0, 0.0),
        (10, 2, "other", 2, 1.0, 40.0), (13, 3, None, 4, 1.0, 0.0),
    ]
    arr = spark.createDataFrame([(1, 300.0)], "account_id long, arr double")
    scores = {r.issue_id: r for r in request_scores(spark.createDataFrame(links, LINKS), arr).collect()}
    assert sum(r.growth_score for r in scores.values()) == pytest.approx(100 + 40)
    assert sum(r.retention_score for r in scores.values()) == pytest.approx(300)
    assert scores[10].growth_score == pytest.approx(75 + 40)  # three of four parts of the deal, and all of the other
    assert scores[12].retention_score == pytest.approx(300 * 5 / (5 + 3 * 0.75 + 0.75))
    assert scores[10].weighted_score == pytest.approx(scores[10].priority_score / 2)
    assert (scores[11].weighted_score, scores[12].weighted_score, scores[13].priority_score) == (None, None, 0)
