"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        col = df[c]
        if str(col.dtype).startswith("datetime64"):
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = col.astype("datetime64[us]").astype("int64")
        elif col.dtype == object:
            df[c] = col.map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else
                            (float(v) if hasattr(v, "as_tuple") else v))
    return df


def _key(v):
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return (0, "")
    return (1, repr(v) if not isinstance(v, (int, float)) else f"{float(v):+.6e}")


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normalize(actual), _normalize(expected)
    exact = [c for c in a.columns if a[c].dtype.kind not in "fc" and e[c].dtype.kind not in "fc"]
    order = exact or list(a.columns)

    def sort(df):
        keys = df[order].apply(lambda row: tuple(_key(v) for v in row), axis=1)
        return df.assign(_k=keys).sort_values("_k", kind="stable").drop(columns="_k").reset_index(drop=True)

    a, e = sort(a), sort(e)
    for c in a.columns:
        x, y = a[c], e[c]
        if x.dtype.kind in "fc" or y.dtype.kind in "fc":
            xv = pd.to_numeric(x, errors="coerce").astype(float).to_numpy()
            yv = pd.to_numeric(y, errors="coerce").astype(float).to_numpy()
            nx, ny = np.isnan(xv), np.isnan(yv)
            assert (nx == ny).all(), f"{c}: NULL positions differ in {int((nx != ny).sum())} rows"
            diff = np.abs(xv[~nx] - yv[~nx]) / np.maximum(1.0, np.abs(yv[~nx]))
            assert not diff.size or diff.max() <= rel, f"{c}: max relative difference {diff.max():.3g}"
        else:
            xs = [None if v is None or (isinstance(v, float) and np.isnan(v)) else v for v in x]
            ys = [None if v is None or (isinstance(v, float) and np.isnan(v)) else v for v in y]
            bad = [(p, q) for p, q in zip(xs, ys) if p != q]
            assert not bad, f"{c}: {len(bad)} values differ, e.g. {bad[:3]}"
