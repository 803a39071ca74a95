"""Order-insensitive comparison of result tables, with a float tolerance."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype.kind in "iuf" or str(df[c].dtype) in ("Int64", "Int32", "Float64"):
            df[c] = pd.to_numeric(df[c], errors="coerce").astype(float)
        elif df[c].dtype == object:
            df[c] = df[c].map(
                lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else (tuple(v) if isinstance(v, (list, np.ndarray)) else v)
            )
    return df


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    """Same columns, same number of rows, and equal rows after sorting (floats within ``tol``)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normal(actual), _normal(expected)
    keys = [c for c in a.columns if a[c].dtype.kind != "f"] + [c for c in a.columns if a[c].dtype.kind == "f"]
    a = a.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        if a[c].dtype.kind == "f" or e[c].dtype.kind == "f":
            x = pd.to_numeric(a[c], errors="coerce").astype(float).to_numpy()
            y = pd.to_numeric(e[c], errors="coerce").astype(float).to_numpy()
            ok = np.isclose(x, y, rtol=tol, atol=tol, equal_nan=True)
        else:
            ok = np.array([(p == q) or (pd.isna(p) and pd.isna(q)) for p, q in zip(a[c].tolist(), e[c].tolist())])
        assert ok.all(), f"column {c}: {int((~ok).sum())} rows differ"
