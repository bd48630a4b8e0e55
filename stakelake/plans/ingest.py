"""Incremental ingest of a date window into the month-partitioned lake.

For one window: compare the source's fingerprint (max ts, min ts, count of
distinct rows) with the lake's rows of the same dates and skip when equal;
otherwise merge the window's distinct rows into the *whole* of every month it
touches and publish only those months. Rows outside the window, in the same
or other months, are never lost.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelake.operators.ingest import (
    keyed_lake_rows,
    listed_keys,
    record_marks,
    rows_of_other_keys,
    rows_of_shared_keys,
    shared_keys,
    upsert_coalesce,
    window_fingerprint,
)
from stakelake.runtime import HadoopFS, shared_root
from stakelake.schema import ROW_KEY_PARTS, lake_schema
from stakelake.functions.time import window_instants
from stakelake.sources.extract import extract_date_window
from stakelake.sources.lake import (
    lake_has_data,
    lake_scan,
    lake_scan_months,
    lake_scan_window,
    mark_ready,
    publish_staged,
    recover_lake,
    stage_months,
    staged_path,
)
from stakelake.sources.tables import conform_to_raw


#: Keys with several rows that are broadcast at most; with more of them all rows are grouped.
MOST_SHARED_KEYS = 2_000_000


class KeyConflictError(RuntimeError):
    """Two different source rows share one lake row key."""


def conflicting_rows(source: DataFrame, start: dt.date, end: dt.date, ts_col: str = "ts",
                     key_cols=ROW_KEY_PARTS) -> DataFrame:
    """The distinct rows of a window that share their row key with a different one, as lake rows."""
    window = extract_date_window(conform_to_raw(source, ts_col), start, end, ts_col)
    return keyed_lake_rows(window, key_cols, ts_col).where("key_variants > 1").drop("key_variants")


@dataclass
class IngestResult:
    """Outcome of one window: action, rows in the touched months, lake size, both fingerprints."""

    action: str
    rows_written: int
    lake_rows: int
    source_fingerprint: tuple
    lake_fingerprint: tuple
    months: tuple = ()

    def as_dataframe(self, spark: SparkSession) -> DataFrame:
        """One row: action, rows_written, lake_rows."""
        return spark.createDataFrame(
            [(self.action, int(self.rows_written), int(self.lake_rows))],
            "action string, rows_written bigint, lake_rows bigint",
        )


def _fingerprint(df: DataFrame, ts_col: str) -> tuple:
    row = window_fingerprint(df, ts_col).first()
    return (row["max_ts"], row["min_ts"], int(row["num_records"]))


def _spans(rows: DataFrame, ts_col: str) -> DataFrame:
    """Keyed rows as `_profile` takes them, each on its own."""
    at = F.col(ts_col)
    return rows.select("year", "month", F.lit(1).alias("n"), at.alias("first"), at.alias("last"), "key_variants")


def _profile(spans: DataFrame) -> tuple[tuple, set, int]:
    """One job: fingerprint, the distinct (year, month) and the most variants of a key."""
    row = spans.agg(
        F.max("last").alias("max_ts"),
        F.min("first").alias("min_ts"),
        F.sum("n").alias("n"),
        F.collect_set(F.col("year") * 100 + F.col("month")).alias("ym"),
        F.max("key_variants").alias("most"),
    ).first()
    fingerprint = (row["max_ts"], row["min_ts"], int(row["n"] or 0))
    months = {(c // 100, c % 100) for c in (row["ym"] or [])}
    return fingerprint, months, int(row["most"] or 0)


def _lake_profile(spark, lake, start, end, incoming_months, inside, ts_col):
    """One job over the window's and the incoming months: window fingerprint, window months,
    and the number of rows in the incoming months (the rows a merge will replace)."""
    span = []
    y, m = start.year, start.month
    while (y, m) <= (end.year, end.month):
        span.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    codes = sorted(yy * 100 + mm for yy, mm in incoming_months) or [-1]
    code = F.col("year") * 100 + F.col("month")
    row = lake_scan_months(spark, lake, set(span) | set(incoming_months), ts_col).agg(
        F.max(F.when(inside, F.col(ts_col))).alias("max_ts"),
        F.min(F.when(inside, F.col(ts_col))).alias("min_ts"),
        F.count_if(inside).alias("n"),
        F.collect_set(F.when(inside, code)).alias("ym"),
        F.count_if(code.isin(codes)).alias("replaced"),
    ).first()
    fingerprint = (row["max_ts"], row["min_ts"], int(row["n"] or 0))
    months = {(c // 100, c % 100) for c in (row["ym"] or [])}
    return fingerprint, months, int(row["replaced"] or 0)


def _count_months(spark: SparkSession, lake: str, months, ts_col: str) -> int:
    return lake_scan_months(spark, lake, months, ts_col).count() if months else 0


def incremental_ingest(
    spark: SparkSession,
    source: DataFrame,
    lake: str,
    start: dt.date,
    end: dt.date,
    ts_col: str = "ts",
    key_cols=ROW_KEY_PARTS,
    force: bool = False,
    without_conflicts: bool = False,
    record_to: str | None = None,
    record_fields: dict | None = None,
    lake_rows: int | None = None,
) -> IngestResult:
    """Load or merge one inclusive date window of `source` into the lake at `lake`.

    action is 'rejected' (start after end), 'skipped' (fingerprints equal and
    not forced), 'loaded' (the lake held no rows) or 'merged'. `ts_col` names
    the event time in the source and in the lake. Different rows with one row
    key raise KeyConflictError and leave the lake as it was, or stay out of it
    with `without_conflicts`. `lake_rows`,
    when known (e.g. from the previous run's result), saves counting the
    whole lake. When `record_to` is given, the result is written there as
    JSON exactly when the months are published, so a restart never sees
    data without its result or a result without its data.
    """
    shared_root(spark)
    recover_lake(spark, lake)
    fs, whole_lake = HadoopFS(spark, lake), lambda: lake_scan(spark, lake, lake_schema(ts_col))

    def finish(res: IngestResult) -> IngestResult:
        # Published runs wrote their record together with their months.
        if record_to and not fs.exists(record_to):
            fs.write_text(record_to, _record(res, record_fields))
        return res

    if start > end:
        total = lake_rows if lake_rows is not None else whole_lake().count()
        return finish(IngestResult("rejected", 0, total, (), ()))
    window = extract_date_window(conform_to_raw(source, ts_col), start, end, ts_col)
    if not force and lake_has_data(spark, lake):
        # Most scheduled runs find nothing new; they read only the record keys and times.
        found = _fingerprint(record_marks(window, ts_col), ts_col)
        known = _fingerprint(lake_scan_window(spark, lake, start, end, ts_col), ts_col)
        if found == known:
            total = lake_rows if lake_rows is not None else whole_lake().count()
            return finish(IngestResult("skipped", 0, total, found, known))
    # The source is immutable, so a lost cached block is simply recomputed from it.
    listed = listed_keys(window, key_cols, ts_col).persist(StorageLevel.MEMORY_AND_DISK)
    shared = shared_keys(window, key_cols, ts_col, listed)
    # Only grouped rows are kept. The others are read again, which leaves the memory to sorting them.
    if in_place := shared.count() <= MOST_SHARED_KEYS:
        grouped = rows_of_shared_keys(window, shared, key_cols, ts_col).persist(StorageLevel.MEMORY_AND_DISK)
        incoming = rows_of_other_keys(window, shared, key_cols, ts_col).unionByName(grouped)
    else:
        grouped = keyed_lake_rows(window, key_cols, ts_col, in_time_order="ts" in key_cols)
        incoming = grouped = grouped.persist(StorageLevel.MEMORY_AND_DISK)
    wanted = "key_variants = 1" if without_conflicts else "true"
    incoming, spans = incoming.where(wanted), _spans(grouped.where(wanted), ts_col)
    if in_place:
        others = listed.where("_key IS NULL").drop("_key")
        spans = spans.unionByName(others.withColumn("key_variants", F.lit(1)))
    try:
        return finish(_ingest(spark, incoming, spans, lake, start, end, ts_col, key_cols, force,
                              record_to, record_fields, lake_rows))
    finally:
        grouped.unpersist()
        listed.unpersist()


def _merged(incoming: DataFrame, old: DataFrame, columns, ts_col: str, key_cols) -> DataFrame:
    """`incoming` merged with the lake rows of its window, moving only rows that may share a key.

    If the key includes the event time, these are the rows of snapshots that the lake has; there is
    one event time per snapshot and record kind, so the times are few and broadcast.
    """
    if "ts" not in key_cols:
        return upsert_coalesce(incoming, old, columns=columns)
    times = F.broadcast(old.select(ts_col).distinct())
    known, new = (incoming.join(times, ts_col, how) for how in ("left_semi", "left_anti"))
    return upsert_coalesce(known, old, columns=columns).unionByName(new.select(*columns))


def _ingest(spark, incoming, spans, lake, start, end, ts_col, key_cols, force, record_to, record_fields,
            lake_rows=None):
    src_fp, incoming_months, most = _profile(spans)
    has_lake, schema = lake_has_data(spark, lake), lake_schema(ts_col)
    lo, hi = window_instants(start, end)
    inside = (F.col(ts_col) >= F.lit(lo)) & (F.col(ts_col) < F.lit(hi))
    if has_lake:
        lake_fp, window_months, replaced = _lake_profile(
            spark, lake, start, end, incoming_months, inside, ts_col
        )
        lake_total = lake_rows if lake_rows is not None else lake_scan(spark, lake, schema).count()
    else:
        lake_fp, window_months, replaced, lake_total = (None, None, 0), set(), 0, 0
    if not force and src_fp == lake_fp:
        return IngestResult("skipped", 0, lake_total, src_fp, lake_fp)
    if most > 1:
        bad = incoming.where(F.col("key_variants") > 1).select("unique_hash").limit(1).collect()
        raise KeyConflictError(f"two different rows share unique_hash {bad[0]['unique_hash']}")
    other_months = window_months - incoming_months
    action = "merged" if has_lake else "loaded"
    if not incoming_months:
        written = _count_months(spark, lake, other_months, ts_col)
        return IngestResult(action, written, lake_total, src_fp, lake_fp)
    if has_lake:
        current = lake_scan_months(spark, lake, incoming_months, ts_col)
        # Only lake rows inside the window can match an incoming row; the rest of
        # each month passes through without a shuffle.
        result_rows = _merged(incoming, current.where(inside), schema.names, ts_col, key_cols).unionByName(
            current.where(~inside | F.col(ts_col).isNull())
        )
    else:
        result_rows = incoming.select(*schema.names)
    run = stage_months(spark, result_rows, lake, ts_col=ts_col, in_place=True)
    staged = spark.read.schema(schema).parquet(staged_path(lake, run)).count()
    res = IngestResult(
        action,
        staged + _count_months(spark, lake, other_months, ts_col),
        lake_total - replaced + staged,
        src_fp,
        lake_fp,
        tuple(sorted(incoming_months)),
    )
    mark_ready(spark, lake, run, _record(res, record_fields) if record_to else None, record_to)
    publish_staged(spark, lake, run)
    return res


def _record(res: IngestResult, fields: dict | None) -> str:
    out = dict(fields or {})
    out.update(action=res.action, rows_written=res.rows_written, lake_rows=res.lake_rows)
    return json.dumps(out)


def first_load(spark: SparkSession, source: DataFrame, lake: str, ts_col: str = "ts",
               key_cols=ROW_KEY_PARTS) -> IngestResult:
    """Load every row of `source` into the lake; a re-run on an unchanged lake is skipped."""
    bounds = source.agg(F.min(ts_col).alias("lo"), F.max(ts_col).alias("hi")).first()
    if bounds["lo"] is None:
        return IngestResult("skipped", 0, lake_scan(spark, lake, lake_schema(ts_col)).count(), (), ())
    start, end = _utc_day(bounds["lo"]), _utc_day(bounds["hi"])
    return incremental_ingest(spark, source, lake, start, end, ts_col, key_cols)


def source_window(source: DataFrame, ts_col: str = "ts") -> tuple[dt.date, dt.date] | None:
    """UTC dates of the earliest and the latest event in source."""
    bounds = source.agg(F.min(ts_col).alias("lo"), F.max(ts_col).alias("hi")).first()
    if bounds["lo"] is None:
        return None
    return _utc_day(bounds["lo"]), _utc_day(bounds["hi"])


def _utc_day(ts: dt.datetime) -> dt.date:
    if ts.tzinfo is None:
        # PySpark returns naive datetimes in this process's local time zone.
        ts = ts.astimezone()
    return ts.astimezone(dt.timezone.utc).date()
