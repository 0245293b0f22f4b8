"""Fitted curves, peer percentiles and the propensity model against brute-force and held-out checks."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from meridian.plans import planning
from meridian.sources.tables import Tables


def test_coverage_curves_equal_numpy_least_squares(spark, small):
    snaps = Tables(spark, small).deal_snapshots
    points = planning.coverage_points(snaps).toPandas()
    fitted = {r.sales_segment: r for r in planning.coverage_curves(snaps).collect()}
    for segment, frame in points.groupby("sales_segment"):
        degree = min(planning.CURVE_DEGREE, len(frame) - 1)
        want = np.polynomial.polynomial.polyfit(frame["day"], frame["coverage"], degree)
        got = [getattr(fitted[segment], f"c{i}") for i in range(degree + 1)]
        assert np.allclose(got, want, atol=1e-6)
        assert fitted[segment].points == len(frame)


def test_peer_percentiles_equal_python(spark, small):
    snaps = Tables(spark, small).deal_snapshots
    long = planning.owner_metrics(snaps).filter(F.col("value").isNotNull()).toPandas()
    got = planning.peer_scores(snaps).toPandas()
    for metric, frame in long.groupby("metric"):
        floor = np.percentile(frame["value"], 10)
        kept = frame[frame["value"] > floor]["value"]
        row = got[got.metric == metric].iloc[0]
        assert abs(row.peer_median - round(float(np.percentile(kept, 50)), 4)) < 1e-3
        assert len(got[got.metric == metric]) == len(kept)


def auc(frame) -> float:
    positives = frame[frame.label == 1]["expansion_probability"].to_numpy()
    negatives = frame[frame.label == 0]["expansion_probability"].to_numpy()
    return float((positives[:, None] > negatives[None, :]).mean() + 0.5 * (positives[:, None] == negatives[None, :]).mean())


def test_propensity_pipeline_learns_a_planted_signal(spark):
    # Made-up feature rows: accounts with open growth pipeline expand; the rest is noise.
    rng = np.random.default_rng(7)
    n = 600
    growth = rng.exponential(1000, n) * (rng.random(n) < 0.5)
    rows = [
        (i, *(float(x) for x in rng.normal(0, 1, 5)), float(growth[i]), 0.0, float(growth[i] > 0 and rng.random() < 0.9))
        for i in range(n)
    ]
    cols = ["account_id", "arr_now", "arr_change_3m", "open_pipeline", "tickets_90d", "seats_now",
            "open_growth_pipeline_90d", "renewal_arr_90d", "label"]
    df = spark.createDataFrame(rows, cols)
    train, held_out = df.filter("account_id % 3 <> 0"), df.filter("account_id % 3 = 0")
    model = planning.fit_propensity(train)
    scored = planning.score(model, held_out).select("expansion_probability", "label").toPandas()
    assert auc(scored) > 0.8


def test_propensity_scores_every_account_on_the_tables(spark, small):
    t = Tables(spark, small)
    scored = planning.propensity(t.charges, t.deal_snapshots, t.tickets, dt.date(2023, 5, 1), dt.date(2023, 9, 1))
    feats = planning.account_features(t.charges, t.deal_snapshots, t.tickets, dt.date(2023, 9, 1))
    frame = scored.toPandas()
    assert len(frame) == feats.count() and frame["expansion_probability"].between(0, 1).all()
