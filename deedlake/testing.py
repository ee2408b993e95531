"""Comparison of a Spark result with an expected result as bags of rows.

Floating-point values are compared with a relative tolerance, since sums and means may be
accumulated in a different order; everything else must be equal. Used by the test suite.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

REL_TOL = 1e-9
ABS_TOL = 1e-9


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return v.date() if isinstance(v, pd.Timestamp) or v.time() == dt.time(0) else v
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6g}" if isinstance(v, float) else repr(v)) for v in row)


def rows_of(df) -> list[tuple]:
    if isinstance(df, DataFrame):
        rows = [tuple(r) for r in df.collect()]
    elif isinstance(df, list):
        rows = [tuple(r) for r in df]
    else:
        rows = [tuple(r) for r in df.itertuples(index=False, name=None)]
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
        except (TypeError, ValueError):
            return False
    return a == b


def bag_difference(actual, expected, limit: int = 5) -> list[str]:
    """Human-readable differences between two results as bags of rows (empty when they match)."""
    a, e = rows_of(actual), rows_of(expected)
    problems = []
    if len(a) != len(e):
        problems.append(f"row count {len(a)} != {len(e)}")
    for ra, re_ in zip(a, e):
        if len(ra) != len(re_) or not all(_same(x, y) for x, y in zip(ra, re_)):
            problems.append(f"{ra} != {re_}")
            if len(problems) >= limit:
                break
    return problems
