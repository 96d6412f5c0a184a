"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pandas as pd


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        f = float(v)
        return None if math.isnan(f) else round(f, places)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, places) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(frame: pd.DataFrame, places: int = 9) -> Counter:
    out = Counter()
    for rec in frame.itertuples(index=False, name=None):
        out[tuple(_norm(v, places) for v in rec)] += 1
    return out


def spark_rows(df, places: int = 9) -> Counter:
    data = [tuple(r) for r in df.collect()]
    return rows(pd.DataFrame(data, columns=df.columns).astype(object), places)


def duck_frame(con, sql: str) -> pd.DataFrame:
    rel = con.sql(sql)
    return pd.DataFrame(rel.fetchall(), columns=rel.columns).astype(object)


def assert_same(df, con, sql: str, places: int = 9, ignore_columns=()):
    expected = duck_frame(con, sql)
    keep = [c for c in df.columns if c not in ignore_columns]
    assert keep == [c for c in expected.columns if c not in ignore_columns], (df.columns, list(expected.columns))
    got = spark_rows(df.select(*keep), places)
    want = rows(expected[keep], places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
