"""Date-window extracts from an external snapshot source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelake.functions.time import window_instants


def read_source(spark: SparkSession, source: str, fmt: str = "parquet", **options) -> DataFrame:
    """Open an external table: a path for file formats, or a `dbtable` for `jdbc` and the like."""
    reader = spark.read.format(fmt).options(**options)
    return reader.load(source) if fmt not in ("jdbc",) else reader.option("dbtable", source).load()


def extract_date_window(df: DataFrame, start: dt.date, end: dt.date, ts_col: str = "ts") -> DataFrame:
    """Rows whose UTC date of `ts_col` lies in [start, end], both ends inclusive; repeats kept.

    Written as a half-open instant range so the source (Parquet row groups,
    a JDBC WHERE clause) does the filtering.
    """
    lo, hi = window_instants(start, end)
    return df.where((F.col(ts_col) >= F.lit(lo)) & (F.col(ts_col) < F.lit(hi)))


def extract_timestamps(df: DataFrame, start: dt.date, end: dt.date, ts_col: str = "ts") -> DataFrame:
    """Only the event time of the window: the cheap change probe reads one column."""
    return extract_date_window(df.select(ts_col), start, end, ts_col)
