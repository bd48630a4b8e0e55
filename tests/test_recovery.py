"""Jobs that are stopped midway, colliding rows, versions of tables, and exports of other shapes."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stakelake.operators.ingest import add_calendar_columns
from stakelake.operators.validators import build_mart
from stakelake.plans import mart as mart_plans
from stakelake.plans.ingest import incremental_ingest, source_window
from stakelake.plans.mart import changed_rows, publish_mart_versions, store_mart_from_files
from stakelake.plans.replay import replay_with_recovery
from stakelake.runtime import HadoopFS
from stakelake.schema import RAW_COLUMNS, lake_schema
from stakelake.sources.lake import lake_scan
from stakelake.sources.versions import current_folder, materialize_table, version_log
from tests.compare import assert_same_spark_rows
from tests.fixtures import TS100, TS101, nominator, raw_df, staker, two_eras_rows

UTC = dt.timezone.utc
REQUESTS = "request_id long, requested_at timestamp, source_table string, window_start date, window_end date, force boolean"


class Stopped(Exception):
    """Stands for a job that is ended."""


@pytest.fixture
def stop_at(monkeypatch):
    """Make the n-th change of the file system from now on end the job, before or after it takes effect."""
    real = {name: getattr(HadoopFS, name) for name in ("rename", "write_text")}

    def arm(n, after=False):
        left = [n]

        def counted(name):
            def change(self, *args):
                left[0] -= 1
                if left[0] == 0 and not after:
                    raise Stopped
                real[name](self, *args)
                if left[0] == 0:
                    raise Stopped

            return change

        for name in real:
            monkeypatch.setattr(HadoopFS, name, counted(name))

    return arm


def run_until_done(stop_at, job):
    """Stop the job at its first, second, third... change of files, and go on each time, until it ends by itself."""
    for n in range(2, 60):
        stop_at(1 + n // 2, after=n % 2 == 1)
        try:
            return job()
        except Stopped:
            continue
    raise AssertionError("the job never ended")


def requests(spark, *rows):
    return spark.createDataFrame(
        [(i, dt.datetime(2024, 5, i, tzinfo=UTC), table, start, end, False) for i, (table, start, end) in enumerate(rows, 1)],
        REQUESTS,
    )


MARCH, APRIL = dt.date(2024, 3, 31), dt.date(2024, 4, 1)


def backfill(spark):
    """Two days; on the second, two records of one account share their row key."""
    rows = two_eras_rows()
    rows.append(dict(staker(101, TS101, "VALAA1", 7.0, 0.1, 1.0), storage="Validators"))
    wanted = requests(spark, ("a", MARCH, MARCH), ("a", MARCH, APRIL), ("a", APRIL, APRIL))
    return wanted, raw_df(spark, rows)


EXPECTED_ATTEMPTS = [
    (1, 1, "loaded", 0, 11, 11),
    (2, 1, "failed", 2, 0, 11), (2, 2, "merged", 0, 14, 14),
    (3, 1, "failed", 2, 0, 14), (3, 2, "merged", 0, 3, 14),
]


def test_colliding_rows_are_set_aside(spark, scratch_dir):
    wanted, rows = backfill(spark)
    lake, quarantine = f"{scratch_dir}/lake", f"{scratch_dir}/quarantine"
    found = replay_with_recovery(spark, wanted, lambda _: rows, lake, quarantine)
    assert sorted(map(tuple, found.collect())) == EXPECTED_ATTEMPTS
    aside = spark.read.parquet(quarantine).groupBy("request_id", "storage").count().collect()
    assert sorted(map(tuple, aside)) == [(r, s, 1) for r in (2, 3) for s in ("ErasStakers", "Validators")]
    assert lake_scan(spark, lake).where("era = 101 AND address_ss58 = 'VALAA1'").count() == 0


def test_stopped_recovery_goes_on(spark, scratch_dir, stop_at):
    wanted, rows = backfill(spark)
    lake, quarantine = f"{scratch_dir}/lake", f"{scratch_dir}/quarantine"
    found = run_until_done(stop_at, lambda: replay_with_recovery(spark, wanted, lambda _: rows, lake, quarantine))
    assert sorted(map(tuple, found.collect())) == EXPECTED_ATTEMPTS
    assert spark.read.parquet(quarantine).count() == 4 and lake_scan(spark, lake).count() == 14


def test_readers_always_find_a_whole_table(spark, scratch_dir, stop_at):
    table, rows = f"{scratch_dir}/table", lambda n: spark.range(n).withColumn("n", F.lit(n))
    assert current_folder(spark, table) is None
    materialize_table(spark, rows(3), table)
    for n, after in ((1, False), (1, True)):
        stop_at(n, after)
        with pytest.raises(Stopped):
            materialize_table(spark, rows(5), table)
        found = [tuple(r) for r in spark.read.parquet(current_folder(spark, table)).collect()]
        assert Counter(found) == Counter((k, n) for n in [5 if after else 3] for k in range(n))
    assert [v["version"] for v in version_log(spark, table)] == [1, 2]


def test_stopped_publication_gives_the_same_versions(spark, scratch_dir, stop_at):
    first = raw_df(spark, two_eras_rows())
    late = raw_df(spark, [staker(101, TS101, "VALAA1", 9.0, 0.1, 1.0), nominator(101, TS101, "N9", '{"targets":["VALAA1"]}')])
    wanted = requests(spark, ("a", MARCH, APRIL), ("a", MARCH, APRIL), ("b", APRIL, APRIL))
    source = {"a": first, "b": late}.get
    job = lambda: publish_mart_versions(spark, wanted, source, f"{scratch_dir}/lake", f"{scratch_dir}/mart")
    versions = run_until_done(stop_at, job).collect()
    assert sorted(map(tuple, versions)) == [(1, 1, 9, 9, 0), (2, 3, 9, 1, 1)]
    stored = spark.read.parquet(current_folder(spark, f"{scratch_dir}/mart")).select(*mart_plans.MART_COLUMNS)
    assert_same_spark_rows(stored, build_mart(lake_scan(spark, f"{scratch_dir}/lake")))


def test_new_version_computes_only_the_changed_days(spark, scratch_dir, monkeypatch):
    first = raw_df(spark, two_eras_rows())
    late = raw_df(spark, [staker(101, TS101, "VALAA1", 9.0, 0.1, 1.0)])
    wanted = requests(spark, ("a", MARCH, APRIL), ("b", APRIL, APRIL))
    computed = []
    monkeypatch.setattr(mart_plans, "build_mart", lambda rows, **how: computed.append(
        {r.era for r in rows.select("era").distinct().collect()}) or build_mart(rows, **how))
    mart_plans.publish_mart_versions(spark, wanted, {"a": first, "b": late}.get, f"{scratch_dir}/lake", f"{scratch_dir}/mart")
    assert computed == [{100, 101}, {101}]
    stored = spark.read.parquet(current_folder(spark, f"{scratch_dir}/mart")).select(*mart_plans.MART_COLUMNS)
    assert_same_spark_rows(stored, build_mart(lake_scan(spark, f"{scratch_dir}/lake")))


def test_changed_rows_count_copies_singly(spark):
    rows = build_mart(raw_df(spark, two_eras_rows()))
    one = rows.where("era = 101").limit(1)
    assert changed_rows(rows.unionByName(one).unionByName(one), rows) == (2, 0)
    assert changed_rows(rows.limit(0), rows) == (0, 9)


def test_mart_over_files_with_different_columns(spark, scratch_dir):
    rows = two_eras_rows()
    old = ["address_ss58", "address_pubkey", "storage", "block_number", "block_hash", "ts", "era", "pv", *(
        c for c in RAW_COLUMNS if c.startswith("validator_"))]
    dated = lambda part: add_calendar_columns(raw_df(spark, part)).drop("date")
    april = [staker(99, dt.datetime(2024, 4, 2, tzinfo=UTC), "VALAA1", 5.0, 0.1, 1.0)]
    write = lambda df, folder: df.write.mode("append").partitionBy("year", "month").parquet(folder)
    files = f"{scratch_dir}/files"
    write(dated(rows[:9] + april).select(*old, "year", "month"), files)
    write(dated(rows[9:]), files)
    write(dated([nominator(101, TS101, "STAGED", '{"targets":["VALAA1"]}')]), f"{files}/staged")
    found = store_mart_from_files(spark, f"{files}/*/*/*.parquet", files, f"{scratch_dir}/mart")
    expected = raw_df(spark, rows[:9] + april).withColumn("section", F.lit(None).cast("string"))
    assert_same_spark_rows(found, build_mart(expected.unionByName(raw_df(spark, rows[9:]))))


def test_event_time_of_another_name(spark, scratch_dir):
    rows = raw_df(spark, two_eras_rows())
    renamed = rows.withColumnRenamed("ts", "block_time")
    lake, window = f"{scratch_dir}/lake", source_window(renamed, "block_time")
    ingest = lambda df: incremental_ingest(spark, df, lake, *window, ts_col="block_time").action
    assert ingest(renamed) == "loaded"
    # Whoever reads the record values of an unchanged window fails here.
    unread = renamed.withColumn("pv", F.raise_error(F.lit("read")).cast("string"))
    assert ingest(unread) == "skipped"
    late = raw_df(spark, [staker(100, TS100, "VALCC3", 500.0, 1.0, 4.0), staker(100, TS100, "VALNEW", 1.0, 0.0, 1.0)])
    assert ingest(late.withColumnRenamed("ts", "block_time")) == "merged"
    found = lake_scan(spark, lake, lake_schema("block_time"))
    assert "ts" not in spark.read.parquet(lake).columns

    incremental_ingest(spark, rows, f"{scratch_dir}/usual", *window)
    incremental_ingest(spark, late, f"{scratch_dir}/usual", *window)
    assert_same_spark_rows(found.withColumnRenamed("block_time", "ts"), lake_scan(spark, f"{scratch_dir}/usual"))
