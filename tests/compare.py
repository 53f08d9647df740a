"""Order-insensitive comparison of a Spark result with a pandas frame, floats within 1e-9."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, float) and v.is_integer() and abs(v) < 2 ** 53:
        return int(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(v, (list, dict)) and pd.isna(v)) else v) for v in rec))

    def key(r):
        return (tuple((x is None, "" if isinstance(x, float) else str(x)) for x in r)
                + tuple((x is None, x if isinstance(x, float) else 0.0) for x in r))
    return sorted(out, key=key)


def same(got: pd.DataFrame, expected: pd.DataFrame) -> bool:
    if list(got.columns) != list(expected.columns):
        raise AssertionError(f"columns {list(got.columns)} != {list(expected.columns)}")
    a, b = rows(got), rows(expected)
    if len(a) != len(b):
        raise AssertionError(f"{len(a)} rows != {len(b)} rows")
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (int, float)):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
    return True
