"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd


def _iso(text: str) -> str:
    # a date and a midnight timestamp print alike, so DATE and TIMESTAMP columns compare
    return text[:-9] if text.endswith(" 00:00:00") else text


def _norm_col(s: pd.Series) -> pd.Series:
    if isinstance(s.dtype, pd.DatetimeTZDtype):
        return s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]").astype(str).map(_iso)
    if pd.api.types.is_datetime64_any_dtype(s):
        return s.astype("datetime64[us]").astype(str).map(_iso)
    if s.dtype == object:
        def conv(v):
            if v is None or (isinstance(v, float) and np.isnan(v)):
                return None
            if isinstance(v, dt.datetime):
                if v.tzinfo is not None:
                    v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
                return _iso(str(pd.Timestamp(v).as_unit("us")))
            if isinstance(v, dt.date):
                return v.isoformat()
            if isinstance(v, (list, tuple, np.ndarray)):
                return str(list(v))
            return v
        return s.map(conv)
    return s


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame({c: _norm_col(df[c]) for c in df.columns})
    for c in out.columns:
        if pd.api.types.is_integer_dtype(out[c]) or pd.api.types.is_bool_dtype(out[c]):
            out[c] = out[c].astype("Int64").astype(object)
    return out


def _is_float(s: pd.Series) -> bool:
    return pd.api.types.is_float_dtype(s)


def assert_same_rows(spark_df: pd.DataFrame, oracle_df: pd.DataFrame, tol: float = 1e-6) -> None:
    a, b = normalize(spark_df), normalize(oracle_df)
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    exact = [c for c in a.columns if not (_is_float(a[c]) or _is_float(b[c]))]
    floats = [c for c in a.columns if c not in exact]
    key = lambda df: df[exact].astype(str).agg("|".join, axis=1) if exact else pd.Series([""] * len(df))
    a = a.assign(_k=key(a)).sort_values("_k", kind="stable").reset_index(drop=True)
    b = b.assign(_k=key(b)).sort_values("_k", kind="stable").reset_index(drop=True)
    bad = (a["_k"] != b["_k"])
    assert not bad.any(), f"rows differ, first: spark {a[bad].head(3).to_dict('records')} oracle {b[bad].head(3).to_dict('records')}"
    for c in floats:
        x = pd.to_numeric(a[c], errors="coerce").to_numpy(dtype=float)
        y = pd.to_numeric(b[c], errors="coerce").to_numpy(dtype=float)
        same = (np.isnan(x) & np.isnan(y)) | np.isclose(x, y, rtol=tol, atol=tol)
        assert same.all(), f"column {c} differs, first rows: {a.loc[~same, [*exact, c]].head(3).to_dict('records')} vs {y[~same][:3]}"
