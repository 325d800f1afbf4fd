"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "wide_readings", "narrow_readings", "sites", "reading_lines", "staff_batches", "events", "customer",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()


def _plain(v):
    if v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, np.ndarray)):
        return tuple(
            None if (x is None or x is np.ma.masked or (isinstance(x, float) and np.isnan(x)))
            else int(x) if isinstance(x, (int, np.integer)) else float(x) if isinstance(x, np.floating) else x
            for x in v
        )
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    return v


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].map(_plain)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _sort_key(pdf: pd.DataFrame) -> pd.DataFrame:
    key = pd.DataFrame(index=pdf.index)
    for c in pdf.columns:
        s = pdf[c]
        if pd.api.types.is_numeric_dtype(s) and not pd.api.types.is_bool_dtype(s):
            key[c] = s.astype(float).round(6).fillna(np.inf)
        else:
            key[c] = s.map(lambda v: (v is None or (isinstance(v, float) and np.isnan(v)), str(v)))
    return key


def _same(p, q, rtol, atol) -> bool:
    if p is None or q is None:
        return p is None and q is None
    if isinstance(p, tuple) and isinstance(q, tuple):
        return len(p) == len(q) and all(_same(a, b, rtol, atol) for a, b in zip(p, q))
    if isinstance(p, (float, np.floating)) or isinstance(q, (float, np.floating)):
        return bool(np.isclose(float(p), float(q), rtol=rtol, atol=atol))
    return p == q


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rtol=1e-9, atol=1e-9, check_order=False):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normalise(actual), _normalise(expected)
    if not check_order:
        ka, ke = _sort_key(a), _sort_key(e)
        a = a.loc[ka.sort_values(list(ka.columns)).index].reset_index(drop=True)
        e = e.loc[ke.sort_values(list(ke.columns)).index].reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c}: {xv[~ok][:5]} vs {yv[~ok][:5]}"
        else:
            xs = [None if (v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT) else v for v in x]
            ys = [None if (v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT) else v for v in y]
            bad = [(i, p, q) for i, (p, q) in enumerate(zip(xs, ys)) if not _same(p, q, rtol, atol)]
            assert not bad, f"column {c}: first differences {bad[:5]}"


def assert_matches_sql(df, sql: str, folder: str, **kw):
    expected = duck(folder).execute(sql).df()
    assert_frames_match(to_pandas(df), expected, **kw)
