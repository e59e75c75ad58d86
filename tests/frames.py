"""Helpers to compare a Spark result with an expected pandas frame."""

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "load_requests",
    "observation_payloads",
    "station_payloads",
    "stations",
    "weather_observations",
    "observation_updates",
    "events",
]


def duck(tables_dir) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET timezone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            df[c] = s.map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return df


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, float_tol: float = 1e-9):
    """Same multiset of rows (columns by name, in ``got``'s order)."""
    assert list(got.columns) == [c for c in got.columns if c in expected.columns], (
        list(got.columns),
        list(expected.columns),
    )
    a = _norm(got)
    b = _norm(expected[list(got.columns)])
    assert len(a) == len(b), (len(a), len(b))
    key = [c for c in a.columns]
    a = a.sort_values(key, na_position="first").reset_index(drop=True)
    b = b.sort_values(key, na_position="first").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            ok = np.isclose(
                x.astype(float), y.astype(float), rtol=float_tol, atol=float_tol, equal_nan=True
            )
        else:
            ok = x.astype(str).to_numpy() == y.astype(str).to_numpy()
        assert ok.all(), (c, a[~ok].head(5), b[~ok].head(5))
