"""Build, store and incrementally refresh the validator mart.

The stored mart is Parquet partitioned by the UTC year and month of the
snapshot time. Every input of a snapshot's mart rows (its Nominators and
ErasStakers rows) shares the snapshot's block time, so the mart rows of a
month depend only on the lake rows of that month: after a merge, rebuilding
the merged months and swapping them in equals a full rebuild.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stakelake.functions.time import window_instants
from stakelake.functions.yields import ERAS_PER_YEAR
from stakelake.operators.ingest import add_calendar_columns
from stakelake.operators.validators import build_mart
from stakelake.plans.replay import replay_load_requests
from stakelake.schema import MART_COLUMNS, PARTITION_COLUMNS, RAW_SCHEMA
from stakelake.sources.lake import lake_scan_glob, lake_scan_months, lake_scan_window, publish_months
from stakelake.sources.versions import current_folder, make_current, materialize_table, version_log, write_version


def _with_partitions(mart: DataFrame) -> DataFrame:
    return add_calendar_columns(mart.drop("date")).select(*MART_COLUMNS, *PARTITION_COLUMNS)


def store_mart(spark: SparkSession, raw: DataFrame, target: str,
               eras_per_year: int = ERAS_PER_YEAR, copies: bool = True) -> DataFrame:
    """Build the mart from raw rows and fully replace the stored table; return it read back.

    `copies=False` says that no row comes twice, as in a lake.
    """
    mart = _with_partitions(build_mart(raw, eras_per_year, copies=copies))
    materialize_table(spark, mart, target, partition_by=PARTITION_COLUMNS)
    return read_mart(spark, target, mart.schema)


def store_mart_from_files(spark: SparkSession, pattern: str, base_path: str, target: str) -> DataFrame:
    """Build and store the mart from the export files that match a path pattern, read as one table.

    Files may have different columns: what a file lacks is NULL in its rows. The columns are fixed, so
    which file is read first changes nothing. Repeated rows count once.
    """
    rows = lake_scan_glob(spark, pattern, base_path, RAW_SCHEMA).select(*RAW_SCHEMA.names)
    return store_mart(spark, rows, target)


def read_mart(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The stored mart's 16 columns; a mart without rows has no files to tell its schema from."""
    return spark.read.schema(schema).parquet(current_folder(spark, target)).select(*MART_COLUMNS)


def refresh_mart_months(spark: SparkSession, lake: str, target: str, months,
                        eras_per_year: int = ERAS_PER_YEAR) -> DataFrame:
    """Recompute the mart for the snapshots of `months` only and swap those months in.

    Other stored months are left untouched; the swap happens only after the
    recomputed months are completely written.
    """
    rows = lake_scan_months(spark, lake, months)
    mart = _with_partitions(build_mart(rows, eras_per_year, copies=False))
    publish_months(spark, mart, current_folder(spark, target), in_place=True)
    return read_mart(spark, target, mart.schema)


def changed_rows(new: DataFrame, old: DataFrame) -> tuple[int, int]:
    """How many rows of `new` lack an equal one in `old`, and the other way round; copies count singly.

    The normalized yield is left out, because one late reward changes it for a whole era. Both sides are
    counted in one grouping, where a hash stands for the long lists of nominators.
    """
    columns = [c for c in MART_COLUMNS if c not in ("nominators", "validator_normalized_staking_apr")]
    side = lambda df, n: df.select(*columns, F.sha2("nominators", 256).alias("nominators"), F.lit(n).alias("n"))
    surplus = side(new, 1).unionByName(side(old, -1)).groupBy(*columns, "nominators").agg(F.sum("n").alias("n"))
    row = surplus.agg(*(F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0)) for n in (F.col("n"), -F.col("n")))).first()
    return row[0], row[1]


def publish_mart_versions(spark: SparkSession, requests: DataFrame, source_for: Callable[[str], DataFrame],
                          lake: str, target: str) -> DataFrame:
    """Replay ingest requests and publish the mart as a new version after each that changed the lake.

    One row per version: version, request_id, mart_rows, added_rows and removed_rows (against the version
    before). A request changes only snapshots of its date window: these are computed from the lake again,
    and the others are taken over from the version before. A version becomes current together with its log entry and before the next request runs, so a
    restart after a stop at any point gives the same versions and the same log.
    """
    windows = {int(r["request_id"]): (r["window_start"], r["window_end"]) for r in requests.collect()}

    def publish(done: dict) -> None:
        log = version_log(spark, target)
        if done["action"] not in ("loaded", "merged") or done["request_id"] in [v["request_id"] for v in log]:
            return
        window = windows[done["request_id"]]
        lo, hi = window_instants(*window)
        inside = (F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi))
        mart = _with_partitions(build_mart(lake_scan_window(spark, lake, *window), copies=False))
        stored = lambda folder: spark.read.schema(mart.schema).parquet(folder).select(*mart.columns)
        old = stored(log[-1]["folder"]) if log else spark.createDataFrame([], mart.schema)
        folder = write_version(spark, mart.unionByName(old.where(~inside)), target, PARTITION_COLUMNS)
        added, removed = changed_rows(stored(folder).where(inside), old.where(inside))
        rows = (log[-1]["mart_rows"] if log else 0) + added - removed
        make_current(spark, target, folder, request_id=done["request_id"], mart_rows=rows,
                     added_rows=added, removed_rows=removed)

    replay_load_requests(spark, requests, source_for, lake, after_each=publish)
    columns = ["version", "request_id", "mart_rows", "added_rows", "removed_rows"]
    rows = [tuple(v[c] for c in columns) for v in version_log(spark, target)]
    return spark.createDataFrame(rows, ", ".join(f"{c} long" for c in columns))
