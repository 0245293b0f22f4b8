"""The product event log is stored month by month: it resumes, and replaces only months that changed."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.operators.checks import DataTestFailed
from meridian.plans import product_events
from meridian.session import run_folder
from meridian.sources.monthly import MonthlyTable, month_digests
from meridian.sources.versioned import HadoopFS
from tests.conftest import sf_dir


def event(n: int, month: int, name: str = "issue_creation_other", user: int | None = 1) -> tuple:
    return (f"id{n}", name, "plan", dt.datetime(2023, month, 1 + n % 28, 23, 30, tzinfo=dt.UTC), 1, 2, 3, user, 0, "free")


def frame(spark, rows):
    kinds = "event_id string, event_name string, stage_name string, event_created_at timestamp, project_id long, namespace_id long"
    return spark.createDataFrame(rows, f"{kinds}, top_namespace_id long, user_id long, days_since_signup int, plan_at_event string")


def files(spark, root: str) -> dict[str, set[str]]:
    fs = HadoopFS(spark)
    months = [n for n in fs.list_names(f"{root}/events") if n.startswith("event_month=")]
    return {f"{m}/{d}": set(fs.list_names(f"{root}/events/{m}/{d}")) for m in months for d in fs.list_names(f"{root}/events/{m}")}


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_only_changed_months_are_written_again(spark):
    root = run_folder(spark, "log-test")
    first = [event(n, month) for n, month in enumerate([1, 1, 2, 3, 3, 12])]
    built = product_events.build_activity(spark, frame(spark, first), root)
    assert sum(r.event_count for r in built.collect()) == 6
    before = files(spark, root)
    changed = [*first, event(77, 2, user=None), event(78, 2)]
    again = product_events.build_activity(spark, frame(spark, changed), root)
    after = files(spark, root)
    assert {k.split("/")[0] for k in after.keys() - before.keys()} == {"event_month=2023-02-01"}
    assert all(after[k] == before[k] for k in before)
    assert rows(again) == rows(product_events.build_activity(spark, frame(spark, changed), run_folder(spark, "log-test")))
    assert sum(r.event_count for r in again.collect()) == 7


def test_a_stopped_build_goes_on_with_the_missing_months(spark):
    root = run_folder(spark, "log-test")
    events = frame(spark, [event(n, 1 + n % 5) for n in range(40)])
    monthly = events.withColumn("event_month", F.trunc(F.to_date("event_created_at"), "month"))
    months = month_digests(monthly, "event_month")
    table = MonthlyTable(spark, f"{root}/events", "event_month")
    finished = {m: months[m] for m in sorted(months)[:2]}
    assert table.add(monthly, finished, months_per_job=1) == sorted(finished)
    before = files(spark, root)
    built = product_events.build_activity(spark, events, root)
    after = files(spark, root)
    assert all(after[k] == before[k] for k in before) and len(after) == 5
    assert rows(built) == rows(product_events.daily_activity(events))


def test_a_failed_test_leaves_the_published_tables(spark):
    root = run_folder(spark, "log-test")
    good = frame(spark, [event(1, 1), event(2, 2)])
    built = product_events.build_activity(spark, good, root)
    with pytest.raises(DataTestFailed):
        product_events.build_activity(spark, frame(spark, [event(1, 1), event(1, 2)]), root)
    like = product_events.daily_activity(good).withColumn("event_month", F.col("event_date"))
    assert rows(product_events.published_activity(spark, root, like)) == rows(built)


def plain_spread(points: np.ndarray, k: int, starts: int = 300) -> float:
    """The least sum of squared distances over many starts of a plain k-means."""
    draw, best = np.random.default_rng(0), np.inf
    for _ in range(starts):
        centres = points[draw.choice(len(points), min(k, len(points)), replace=False)]
        for _ in range(60):
            own = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[own == c].mean(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))])
        best = min(best, ((points - centres[own]) ** 2).sum())
    return best


def test_segments_spread_hardly_more_than_the_best_division(spark):
    folder, end = sf_dir("sf0.01"), dt.datetime(2024, 2, 1)
    found = product_events.namespace_segmentation(spark, folder).toPandas()
    events = product_events.product_log(spark, folder).toPandas()
    events = events[(events.event_created_at >= end - dt.timedelta(days=90)) & (events.event_created_at < end)]
    counts = events.groupby(["top_namespace_id", "event_name"]).size().unstack(fill_value=0)
    counts["users"] = events.groupby("top_namespace_id").user_id.nunique()
    points = np.log1p(counts.to_numpy(float))
    points = (points - points.mean(axis=0)) / np.where(points.std(axis=0) > 0, points.std(axis=0), 1)
    found = found.set_index("top_namespace_id").loc[counts.index]
    assert (found.users == counts.users).all() and (found.events == counts.drop(columns="users").sum(axis=1)).all()
    spread = sum(((points[found.segment == s] - points[found.segment == s].mean(axis=0)) ** 2).sum() for s in set(found.segment))
    assert (found.distance**2).sum() == pytest.approx(spread)
    assert spread <= 1.1 * plain_spread(points, 5) and set(found.segment) <= set(range(5))
