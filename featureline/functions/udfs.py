"""Adapters that plug a user's own Python feature logic into a Spark plan.

Native expressions are always preferred; these exist for logic a user can only express
in Python. All three skip rows with a null input (the result is null and the function
is never called) and are checked against the native rules in the tests.

* ``scalar_feature``: one Python call per row (``udf``), the simplest and slowest path;
* ``batch_feature``: Arrow batches handed to pandas (``pandas_udf``), the function still
  called per row but without per-row serialisation overhead;
* ``row_feature``: the function receives each row as a mapping of named fields.
"""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar_feature(fn: Callable[..., float], dtype: str = "double") -> Callable[..., Column]:
    def guarded(*values):
        if any(v is None or v != v for v in values):
            return None
        return float(fn(*values)) if dtype == "double" else fn(*values)

    return F.udf(guarded, dtype)


def _apply_rows(fn: Callable, columns: list[pd.Series]) -> pd.Series:
    frame = pd.concat(columns, axis=1, ignore_index=True)
    valid = frame.notna().all(axis=1)
    out = pd.Series([None] * len(frame), dtype="float64", index=frame.index)
    if valid.any():
        rows = frame[valid].itertuples(index=False, name=None)
        out[valid] = [float(fn(*r)) for r in rows]
    return out


def batch_feature(fn: Callable[..., float], dtype: str = "double") -> Callable[..., Column]:
    @F.pandas_udf(dtype)
    def apply(*columns: pd.Series) -> pd.Series:
        return _apply_rows(fn, list(columns))

    return apply


def row_feature(df: DataFrame, name: str, fn: Callable[[dict], float], cols: list[str],
                dtype: str = "double") -> DataFrame:
    """Append ``name`` = ``fn(row)`` where ``row`` maps each of ``cols`` to its value."""

    @F.pandas_udf(dtype)
    def apply(rows: pd.DataFrame) -> pd.Series:
        valid = rows.notna().all(axis=1)
        out = pd.Series([None] * len(rows), dtype="float64", index=rows.index)
        if valid.any():
            out[valid] = [float(fn(r)) for r in rows[valid].to_dict("records")]
        return out

    return df.withColumn(name, apply(F.struct(*[F.col(c) for c in cols])))
