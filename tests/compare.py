"""Multiset comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("stakings_raw", "stakings_delta", "stakings_legacy", "load_requests")


def tables_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm_value(v.item())
        except (ValueError, AttributeError):
            return v
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, str):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def spark_pandas(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-9) -> None:
    """Same column names and the same multiset of rows (floats within rel)."""
    got = spark_pandas(spark_df)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = sorted(_rows(got, got.columns), key=_key)
    b = sorted(_rows(expected, expected.columns), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        ok = all(_close(x, y, rel) for x, y in zip(ra, rb))
        assert ok, f"row differs:\n  spark:  {ra}\n  duckdb: {rb}"


def assert_same_spark_rows(got, expected, rel=1e-9) -> None:
    """Two Spark DataFrames hold the same multiset of rows (floats within rel)."""
    assert_same_rows(got, spark_pandas(expected), rel)
