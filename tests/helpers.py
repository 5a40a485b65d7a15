"""Comparison helpers shared by the tests."""

import math

import duckdb
import numpy as np
import pandas as pd

from kosha.sources.tables import SCHEMAS


def duck(root):
    con = duckdb.connect()
    for t in SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (list, np.ndarray)):
        return tuple(v)
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat"):
        return str(v)[:10]
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(pdf):
    out = [tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6f}") for x in r))


def same(a, b, tol=1e-6):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x is None or y is None:
            if not (x is None and y is None):
                return False
        elif isinstance(x, (float, int)) and isinstance(y, (float, int)) and not isinstance(x, bool):
            if not math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol):
                return False
        elif x != y:
            return False
    return True


def assert_frames_match(got, want):
    got = got[list(want.columns)]
    a, b = rows(got), rows(want)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert same(x, y), f"\n spark: {x}\n sql:   {y}"
