"""Comparing a Spark result with an expected result, order-insensitively."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def frames_match(left: pd.DataFrame, right: pd.DataFrame, rel=1e-9, abs_=1e-9) -> tuple[bool, str]:
    """Whether two frames hold the same rows (any order), floats compared with tolerance."""
    if list(left.columns) != list(right.columns):
        return False, f"columns differ: {list(left.columns)} vs {list(right.columns)}"
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    lr = [tuple(_norm(v) for v in r) for r in left.itertuples(index=False)]
    rr = [tuple(_norm(v) for v in r) for r in right.itertuples(index=False)]
    float_cols = [i for i, c in enumerate(left.columns) if left[c].dtype.kind == "f" or right[c].dtype.kind == "f"]

    def sort_key(row):
        return tuple(_key([None if i in float_cols else v for i, v in enumerate(row)])) + tuple(
            (0 if row[i] is None else 1, 0.0 if row[i] is None else round(float(row[i]), 6)) for i in float_cols
        )

    lr.sort(key=sort_key)
    rr.sort(key=sort_key)
    for a, b in zip(lr, rr):
        if not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            return False, f"first differing row: {a} vs {b}"
    return True, "ok"
