"""Helpers to compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("telemetry_raw", "telemetry_legacy", "test_runs", "fault_injections", "device_models")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").astype(str).where(s.notna(), None)
        elif s.dtype == object:
            df[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else (bool(v) if isinstance(v, (bool, np.bool_)) else str(v)))
        elif pd.api.types.is_bool_dtype(s):
            df[c] = s.astype(object)
    return df


def differences(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> list[str]:
    """Describe how two result tables differ as multisets of rows (empty when they agree)."""
    cols = list(spark_pdf.columns)
    if list(sql_pdf.columns) != cols:
        return [f"columns differ: {cols} vs {list(sql_pdf.columns)}"]
    if len(spark_pdf) != len(sql_pdf):
        return [f"row counts differ: {len(spark_pdf)} vs {len(sql_pdf)}"]
    a, b = _norm(spark_pdf), _norm(sql_pdf)
    floats = [c for c in cols if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(b[c])]
    keys = [c for c in cols if c not in floats] or cols
    a = a.sort_values(keys, na_position="first", key=lambda s: s.astype(str)).reset_index(drop=True)
    b = b.sort_values(keys, na_position="first", key=lambda s: s.astype(str)).reset_index(drop=True)
    out = []
    for c in cols:
        x, y = a[c], b[c]
        if c in floats:
            x = pd.to_numeric(x, errors="coerce").astype(float)
            y = pd.to_numeric(y, errors="coerce").astype(float)
            ok = (x.isna() & y.isna()) | (np.abs(x - y) <= np.maximum(abs_tol, rel * np.abs(y)))
        else:
            ok = (x.isna() & y.isna()) | (x.astype(str) == y.astype(str))
        if not ok.all():
            i = int(np.flatnonzero(~ok.to_numpy())[0])
            out.append(f"{c}: {int((~ok).sum())} rows differ, e.g. {x.iloc[i]!r} vs {y.iloc[i]!r}")
    return out
