"""The month-partitioned Parquet lake: scans, staged month publishing, table replacement.

Layout: `<lake>/year=Y/month=M/*.parquet`. Writers never touch live months
while computing: a job first writes its complete result under
`<lake>/_staging/<run>/` (hidden from readers by the leading underscore),
marks it ready, and only then swaps each touched month into place, moving the
old month aside under `_replaced/<run>/`. A run interrupted before the ready
mark leaves the lake as it was; one interrupted during the swap is rolled
forward by `recover_lake` on the next run. Replaced months and what stopped
runs left under `_staging/` are kept for whoever looks after the storage.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelake.functions.time import window_instants
from stakelake.runtime import HadoopFS, parquet_micros
from stakelake.schema import LAKE_COLUMNS, LAKE_SCHEMA, PARTITION_COLUMNS, lake_schema

STAGING = "_staging"
REPLACED = "_replaced"
FINISHED = "_finished"
READY = "_READY"
COMPRESSION = "zstd"  # finds the lists and ids that come back in every snapshot


def lake_has_data(spark: SparkSession, path: str) -> bool:
    """False only for a missing folder or one without visible data files; other errors propagate."""
    return HadoopFS(spark, path).has_data_files(path)


def lake_scan(spark: SparkSession, path: str, schema=LAKE_SCHEMA) -> DataFrame:
    """All lake rows with the fixed lake schema; a missing or empty lake gives no rows."""
    if not lake_has_data(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def lake_scan_window(spark: SparkSession, path: str, start: dt.date, end: dt.date,
                     ts_col: str = "ts") -> DataFrame:
    """Lake rows whose UTC date of ts lies in [start, end].

    Only the month folders the window spans are listed and read; the
    instant range is pushed into the Parquet scan for row-group skipping.
    """
    months = []
    y, m = start.year, start.month
    while (y, m) <= (end.year, end.month):
        months.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    lo, hi = window_instants(start, end)
    return lake_scan_months(spark, path, months, ts_col).where(
        (F.col(ts_col) >= F.lit(lo)) & (F.col(ts_col) < F.lit(hi))
    )


def lake_scan_months(spark: SparkSession, path: str, months, ts_col: str = "ts") -> DataFrame:
    """Lake rows of the given (year, month) partitions only.

    The month folders are opened directly (with the lake as base path), so
    neither listing nor reading touches the rest of the lake.
    """
    fs = HadoopFS(spark, path)
    root = path.rstrip("/")
    folders = [
        f"{root}/year={y}/month={m}"
        for y, m in sorted({(int(y), int(m)) for y, m in months})
        if fs.has_data_files(f"{root}/year={y}/month={m}")
    ]
    schema = lake_schema(ts_col)
    if not folders:
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", root)
        .parquet(*folders)
        .select(*schema.names)
    )


def lake_scan_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read files with different column sets as one table; absent columns are NULL."""
    return spark.read.option("mergeSchema", True).parquet(path)


def lake_scan_glob(spark: SparkSession, pattern: str, base_path: str, schema=None) -> DataFrame:
    """Expose the files matching a glob (e.g. `<lake>/*/*/*.parquet`) with partition columns.

    The columns are those of one of the files, or those of `schema`: then files may have different
    columns, what a file lacks is NULL in its rows, and no file is opened to find that out.
    """
    reader = spark.read.option("basePath", base_path)
    return (reader.schema(schema) if schema else reader).parquet(pattern)


def _months_under(fs: HadoopFS, root: str) -> list[tuple[str, str]]:
    out = []
    for y in fs.children(root):
        if y.startswith("year="):
            for m in fs.children(f"{root}/{y}"):
                if m.startswith("month="):
                    out.append((y, m))
    return out


def _roll_forward(fs: HadoopFS, table: str, run: str) -> None:
    staged = f"{table}/{STAGING}/{run}"
    replaced = f"{table}/{REPLACED}/{run}"
    marker = json.loads(fs.read_text(f"{staged}/{READY}") or "{}")
    for y, m in _months_under(fs, staged):
        dst = f"{table}/{y}/{m}"
        if fs.exists(dst):
            fs.rename(dst, f"{replaced}/{y}/{m}")
        fs.rename(f"{staged}/{y}/{m}", dst)
    if marker.get("record_to"):
        # The run's outcome becomes visible only together with its data.
        fs.write_text(marker["record_to"], marker.get("record", ""))
    fs.rename(staged, f"{table}/{FINISHED}/{run}")


def recover_lake(spark: SparkSession, table: str) -> None:
    """Finish swaps of ready staged runs; runs that never became ready have no effect."""
    fs = HadoopFS(spark, table)
    for run in fs.children(f"{table}/{STAGING}"):
        if fs.exists(f"{table}/{STAGING}/{run}/{READY}"):
            _roll_forward(fs, table, run)


def in_time_order(df: DataFrame, partition_by=PARTITION_COLUMNS, ts_col: str = "ts",
                  dealt: bool = False) -> DataFrame:
    """Rows dealt to tasks by time (unless they are to stay as they are `dealt`) and sorted.

    Each month then gets a few files however many shuffle partitions there are, and each file and
    row group covers a short time, so later time-range scans skip most of a month. Rows that stay
    where they are do not move again, but each task may add a file to each month.
    """
    order = [c for c in (*partition_by, "era", ts_col) if c in df.columns]
    return (df if dealt else df.repartitionByRange(*order)).sortWithinPartitions(*order)


def stage_months(spark: SparkSession, df: DataFrame, table: str,
                 partition_by=PARTITION_COLUMNS, ts_col: str = "ts", in_place: bool = False) -> str:
    """Write df, partitioned by month, to a new staged run of `table` (not yet ready).

    With `in_place` every task writes the rows that it has, and none move.
    """
    run = uuid.uuid4().hex
    staged = f"{table}/{STAGING}/{run}"
    with parquet_micros(df.sparkSession):
        rows = in_time_order(df, partition_by, ts_col, dealt=in_place)
        rows.write.partitionBy(*partition_by).parquet(staged, compression=COMPRESSION)
    return run


def staged_path(table: str, run: str) -> str:
    """Folder of one staged run of `table`."""
    return f"{table}/{STAGING}/{run}"


def mark_ready(spark: SparkSession, table: str, run: str, record: str | None = None,
               record_to: str | None = None) -> None:
    """Commit point: from here on the run will be published, now or by `recover_lake`.

    `record` is written to `record_to` when the months are swapped in.
    """
    marker = {"run": run, "record": record, "record_to": record_to}
    HadoopFS(spark, table).write_text(f"{staged_path(table, run)}/{READY}", json.dumps(marker))


def publish_staged(spark: SparkSession, table: str, run: str) -> None:
    """Swap every month of a ready staged run into the table."""
    _roll_forward(HadoopFS(spark, table), table, run)


def publish_months(spark: SparkSession, df: DataFrame, table: str,
                   partition_by=PARTITION_COLUMNS, in_place: bool = False) -> list[tuple[int, int]]:
    """Replace exactly the months df holds; other months stay untouched.

    df may read the months it replaces: it is fully written to the staging
    area before any live file changes.
    """
    recover_lake(spark, table)
    run = stage_months(spark, df, table, partition_by, in_place=in_place)
    mark_ready(spark, table, run)
    fs = HadoopFS(spark, table)
    months = [
        (int(y.split("=", 1)[1]), int(m.split("=", 1)[1]))
        for y, m in _months_under(fs, f"{table}/{STAGING}/{run}")
    ]
    publish_staged(spark, table, run)
    return months


def lake_write_partitioned(spark: SparkSession, df: DataFrame, path: str) -> list[tuple[int, int]]:
    """Write lake rows partitioned by year and month, creating the lake on first load.

    Only the months df holds are replaced, each published whole after the
    complete result is staged; all other months are left as they are.
    """
    return publish_months(spark, df.select(*LAKE_COLUMNS), path)
