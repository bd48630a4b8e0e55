"""Refresh the leaderboard and validator-status outputs as stored tables.

The mart slice for the requested dates is written once as a Parquet table
next to the outputs, so the outputs read it instead of rebuilding the mart
each (and a lost executor re-reads it rather than recomputing the mart);
every output then replaces its own table. The returned frame lists each
output with its location and row count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stakelake.operators import reports
from stakelake.sources.versions import materialize_table

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("output", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def _write_all(spark: SparkSession, outputs: dict[str, DataFrame], out_dir: str) -> DataFrame:
    rows = []
    for name, df in outputs.items():
        path = materialize_table(spark, df, f"{out_dir.rstrip('/')}/{name}")
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def _slice(spark: SparkSession, rows: DataFrame, out_dir: str) -> DataFrame:
    return spark.read.parquet(materialize_table(spark, rows, f"{out_dir.rstrip('/')}/mart_slice"))


def refresh_leaderboard(spark: SparkSession, mart: DataFrame, start: dt.date | None,
                        end: dt.date | None, out_dir: str, k: int = 10) -> DataFrame:
    """Commission tables, stake scatter, yield matrix, activity counts, reward shares and
    the normalized-yield ranking for mart rows dated start..end (None: every date)."""
    chosen = mart if start is None and end is None else reports.mart_date_range(
        mart, start or dt.date.min, end or dt.date.max
    )
    rows = _slice(spark, chosen, out_dir)
    outputs = {
        "top_commission": reports.top_commission(rows, k),
        "bottom_commission": reports.bottom_commission(rows, k),
        "nominators_vs_stake": reports.nominators_vs_stake(rows),
        "apr_pivot": reports.apr_pivot(rows),
        "active_inactive_by_date": reports.active_inactive_by_date(rows),
        "reward_share_pct": reports.reward_share_pct(rows, k),
        "top_normalized_apr_with_other": reports.top_normalized_apr_with_other(rows, k),
    }
    return _write_all(spark, outputs, out_dir)


def refresh_validator_status(spark: SparkSession, mart: DataFrame, day: dt.date,
                             start: dt.date, end: dt.date, out_dir: str) -> DataFrame:
    """Date bounds, the average stake of `day`, and the average stake trend over start..end."""
    rows = _slice(spark, mart.select("era", "date", "validator_total"), out_dir)
    outputs = {
        "mart_date_bounds": reports.date_bounds(rows),
        "avg_stake_snapshot": reports.avg_stake_snapshot(rows, F.lit(day)),
        "avg_stake_trend": reports.avg_stake_trend(rows, start, end),
    }
    return _write_all(spark, outputs, out_dir)
