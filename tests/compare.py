"""Bag comparison of a Spark result with a reference result."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        v = float(v)
        return "NaN" if math.isnan(v) else v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else str(x))) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def reference_rows(con, sql):
    """Run reference SQL; return (column names, rows) without pandas, so NULL
    stays distinct from NaN."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_same_rows(spark_df, expected, tol: float = 1e-6, columns=None):
    cols = columns or list(spark_df.columns)
    names, rows = expected
    missing = [c for c in cols if c not in names]
    assert not missing, f"reference lacks columns {missing}"
    idx = [names.index(c) for c in cols]
    got = sorted(
        (tuple(_norm(x) for x in r) for r in spark_df.select(*cols).collect()), key=_key
    )
    exp = sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if not all(_close(x, y, tol) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
