"""History by update time, against a plain walk over the extracts, and rejected payloads of incremental builds."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

import pytest

from meridian.operators.history import merge_by_update_time
from meridian.plans import namespaces
from meridian.sources.tables import Tables
from tests.conftest import sf_dir

COLUMNS = namespaces.UPDATE_TIME_COLUMNS


def walked(rows: list) -> set:
    """The history that merging the extracts one by one should give."""
    stored: dict[int, list[list]] = {}
    rows = sorted(rows, key=lambda r: r["uploaded_at"])
    for at, extract in groupby(rows, key=lambda r: r["uploaded_at"]):
        best: dict[int, tuple] = {}
        for row in extract:
            values = tuple(row[c] for c in COLUMNS)
            order = (-values[-1].timestamp(), *[(v is not None, v) for v in values[:-1]])
            if row["namespace_id"] not in best or order < best[row["namespace_id"]][0]:
                best[row["namespace_id"]] = (order, values)
        for key, versions in stored.items():
            if key not in best and versions[-1][2] is None:
                versions[-1][2] = at
        for key, (_, values) in best.items():
            versions = stored.setdefault(key, [])
            is_open = bool(versions) and versions[-1][2] is None
            if is_open and values[-1] <= versions[-1][0][-1]:
                continue
            times = [t for v in versions for t in v[1:] if t is not None]
            start = values[-1] if values[-1] <= at and all(values[-1] > t for t in times) else at
            if is_open:
                versions[-1][2] = start
            versions.append([values, start, None])
    return {(key, *values, start, end) for key, versions in stored.items() for values, start, end in versions}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_follows_update_times(spark, folder):
    extracts = Tables(spark, sf_dir(folder)).namespace_extracts
    found = [tuple(r) for r in namespaces.timestamp_history_merge(spark, sf_dir(folder)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == walked(extracts.collect())


def test_only_a_later_update_opens_a_version(spark):
    day = lambda n: dt.datetime(2023, 1, n)
    schema = "id long, name string, updated_at timestamp"
    history = spark.createDataFrame([], schema + ", valid_from timestamp, valid_to timestamp")
    extracts = [
        (day(2), [(1, "a", day(1)), (2, "x", day(1))]),
        (day(4), [(1, "b", day(1))]),  # renamed without an update; 2 vanished
        (day(6), [(1, "c", day(5)), (2, "x", day(1))]),  # updated; 2 is back with an old update time
    ]
    for at, rows in extracts:
        history = merge_by_update_time(history, spark.createDataFrame(rows, schema), "id", ["name", "updated_at"], at)
    assert sorted(tuple(r) for r in history.select("id", "name", "valid_from", "valid_to").collect()) == [
        (1, "a", day(1), day(5)),
        (1, "c", day(5), None),
        (2, "x", day(1), day(4)),
        (2, "x", day(6), None),
    ]
