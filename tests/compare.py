"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd

from tests.conftest import duck


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(folder: str, sql: str) -> list[tuple]:
    con = duck(folder)
    rel = con.sql(sql)
    return sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)


def assert_same_rows(df, folder: str, sql: str) -> None:
    from collections import Counter

    got = rows_of_spark(df)
    want = rows_of_duck(folder, sql)
    got_c, want_c = Counter(got), Counter(want)
    missing = list((want_c - got_c).elements())
    extra = list((got_c - want_c).elements())
    assert len(got) == len(want) and not missing and not extra, (
        f"{len(got)} rows vs {len(want)} expected; missing {missing[:3]}; unexpected {extra[:3]}"
    )
