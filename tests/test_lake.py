"""Lake ingest: hashing, first load, skip, merge, failure atomicity and restart."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stakelake.functions.keys import row_hash
from stakelake.plans.ingest import KeyConflictError, incremental_ingest
from stakelake.plans.replay import replay_load_requests
from stakelake.sources.lake import (
    lake_scan,
    lake_scan_merged_schema,
    lake_scan_window,
    mark_ready,
    recover_lake,
    stage_months,
)
from tests.fixtures import raw_df

UTC = dt.timezone.utc
START, END = dt.date(2024, 4, 1), dt.date(2024, 4, 3)


def row(key, ts, total, own, storage="ErasStakers"):
    return dict(address_ss58=key, address_pubkey=key, section="staking", storage=storage,
                block_number=1, block_hash="0xb", ts=ts, era=1,
                validator_total=total, validator_own=own)


LAKE_BEFORE = [
    row("a", dt.datetime(2024, 3, 31, 15, tzinfo=UTC), 1.0, 1.0),
    row("b", dt.datetime(2024, 4, 1, 0, tzinfo=UTC), 2.0, 2.0),
    row("c", dt.datetime(2024, 4, 2, 15, tzinfo=UTC), 3.0, 3.0),
    row("d", dt.datetime(2024, 4, 20, 15, tzinfo=UTC), 4.0, 4.0),
]
SOURCE = [
    row("b", dt.datetime(2024, 4, 1, 0, tzinfo=UTC), 20.0, None),
    row("e", dt.datetime(2024, 4, 3, 23, 59, 59, tzinfo=UTC), 5.0, 5.0),
    row("f", dt.datetime(2024, 4, 4, 0, tzinfo=UTC), 6.0, 6.0),
]


def state(spark, lake):
    return {r["address_pubkey"]: (r["validator_total"], r["validator_own"])
            for r in lake_scan(spark, lake).collect()}


def files_under(path):
    out = {}
    for root, _, files in os.walk(path):
        for f in files:
            p = os.path.join(root, f)
            out[p] = os.path.getmtime(p)
    return out


def test_hash_vector(spark):
    df = spark.createDataFrame(
        [(100, "0xb100", dt.datetime(2024, 3, 31, 15, tzinfo=UTC), "0xVALAA1")],
        "block_number long, block_hash string, ts timestamp, address_pubkey string",
    )
    got = df.select(row_hash("block_number", "block_hash", "ts", "address_pubkey")).first()[0]
    assert got == "f2cd76b19876c03e1e571f2e46ffd458492df359b5c5d2bf70b389150f24c481"


def test_hash_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 15, 0, 0, 500000, tzinfo=UTC),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        text = df.select(row_hash("ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    import hashlib

    assert text == hashlib.sha256(b"2024-03-31 15:00:00.5").hexdigest()


def test_merge_keeps_history_outside_window(spark, scratch_dir):
    lake = f"{scratch_dir}/lake"
    first = incremental_ingest(spark, raw_df(spark, LAKE_BEFORE), lake, dt.date(2024, 3, 1), dt.date(2024, 4, 30))
    assert first.action == "loaded"
    march = files_under(f"{lake}/year=2024/month=3")
    res = incremental_ingest(spark, raw_df(spark, SOURCE), lake, START, END)
    assert res.action == "merged"
    assert state(spark, lake) == {
        "a": (1.0, 1.0), "b": (20.0, 2.0), "c": (3.0, 3.0), "d": (4.0, 4.0), "e": (5.0, 5.0),
    }
    assert files_under(f"{lake}/year=2024/month=3") == march
    assert res.rows_written == 4 and res.lake_rows == 5
    assert [tuple(r) for r in res.as_dataframe(spark).collect()] == [("merged", 4, 5)]
    again = incremental_ingest(spark, raw_df(spark, SOURCE), lake, START, END, force=True)
    assert state(spark, lake)["b"] == (20.0, 2.0) and again.lake_rows == 5


def test_first_load_then_skip_then_force(spark, scratch_dir):
    lake = f"{scratch_dir}/lake"
    os.makedirs(lake)
    res = incremental_ingest(spark, raw_df(spark, SOURCE), lake, START, END)
    assert res.action == "loaded" and set(state(spark, lake)) == {"b", "e"}
    assert incremental_ingest(spark, raw_df(spark, SOURCE), lake, START, END).action == "skipped"
    changed = [dict(SOURCE[1], validator_own=7.0)] + SOURCE[:1] + SOURCE[2:]
    assert incremental_ingest(spark, raw_df(spark, changed), lake, START, END).action == "skipped"
    assert state(spark, lake)["e"] == (5.0, 5.0)
    forced = incremental_ingest(spark, raw_df(spark, changed), lake, START, END, force=True)
    assert forced.action == "merged" and state(spark, lake)["e"] == (5.0, 7.0)


def test_empty_window_is_skipped(spark, scratch_dir):
    lake = f"{scratch_dir}/lake"
    res = incremental_ingest(spark, raw_df(spark, SOURCE), lake, dt.date(2020, 1, 1), dt.date(2020, 1, 2))
    assert res.action == "skipped" and lake_scan(spark, lake).count() == 0
    rejected = incremental_ingest(spark, raw_df(spark, SOURCE), lake, END, START)
    assert rejected.action == "rejected"


def test_key_conflict_fails_and_leaves_lake(spark, scratch_dir):
    lake = f"{scratch_dir}/lake"
    incremental_ingest(spark, raw_df(spark, SOURCE), lake, START, END)
    before = files_under(lake)
    clash = SOURCE + [dict(SOURCE[1], storage="Nominators")]
    with pytest.raises(KeyConflictError):
        incremental_ingest(spark, raw_df(spark, clash), lake, START, END, force=True)
    assert {p: t for p, t in files_under(lake).items() if "/_" not in p} == \
        {p: t for p, t in before.items() if "/_" not in p}
    wider = f"{scratch_dir}/wider"
    res = incremental_ingest(spark, raw_df(spark, clash), wider, START, END,
                             key_cols=("block_number", "block_hash", "ts", "address_pubkey", "storage"))
    assert res.action == "loaded" and lake_scan(spark, wider).count() == 3


def test_failed_write_leaves_lake(spark, scratch_dir):
    lake = f"{scratch_dir}/lake"
    incremental_ingest(spark, raw_df(spark, SOURCE), lake, START, END)
    before = state(spark, lake)
    broken = raw_df(spark, SOURCE).withColumn(
        "validator_own", F.when(F.col("address_pubkey") == "e", F.raise_error(F.lit("made-up failure")))
    )
    with pytest.raises(Exception):
        incremental_ingest(spark, broken, lake, START, END, force=True)
    assert state(spark, lake) == before


def test_interrupted_publish_rolls_forward(spark, scratch_dir):
    lake = f"{scratch_dir}/lake"
    incremental_ingest(spark, raw_df(spark, SOURCE), lake, START, END)
    rows = lake_scan(spark, lake).withColumn("validator_total", F.lit(99.0))
    # Staged but never marked ready: discarded.
    stage_months(spark, rows, lake)
    recover_lake(spark, lake)
    assert {v[0] for v in state(spark, lake).values()} != {99.0}
    # Marked ready, then the process stopped before swapping: finished on recovery.
    run = stage_months(spark, rows.checkpoint(), lake)
    mark_ready(spark, lake, run)
    recover_lake(spark, lake)
    assert {v[0] for v in state(spark, lake).values()} == {99.0}


def test_window_scan_prunes_partitions(spark, scratch_dir):
    lake = f"{scratch_dir}/lake"
    incremental_ingest(spark, raw_df(spark, LAKE_BEFORE), lake, dt.date(2024, 3, 1), dt.date(2024, 4, 30))
    df = lake_scan_window(spark, lake, START, END)
    assert sorted(r["address_pubkey"] for r in df.collect()) == ["b", "c"]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan
    assert lake_scan_window(spark, f"{scratch_dir}/absent", START, END).count() == 0


def test_merged_schema_reads_older_files(spark, scratch_dir):
    base = f"{scratch_dir}/t"
    spark.createDataFrame([(1,)], "a int").write.parquet(f"{base}/year=2024/month=1")
    spark.createDataFrame([(2, "x")], "a int, b string").write.parquet(f"{base}/year=2024/month=2")
    rows = {r["a"]: r["b"] for r in lake_scan_merged_schema(spark, base).collect()}
    assert rows == {1: None, 2: "x"}


def requests_df(spark, rows):
    return spark.createDataFrame(
        rows,
        "request_id long, requested_at timestamp, source_table string, window_start date, "
        "window_end date, force boolean",
    )


def test_replay_resumes_after_stop(spark, scratch_dir):
    t0 = dt.datetime(2024, 5, 1, tzinfo=UTC)
    reqs = requests_df(spark, [
        (3, t0 + dt.timedelta(hours=2), "new", START, END, None),
        (1, t0, "old", dt.date(2024, 3, 1), dt.date(2024, 4, 30), False),
        (2, t0 + dt.timedelta(hours=1), "old", dt.date(2024, 3, 1), dt.date(2024, 4, 30), False),
        (4, t0 + dt.timedelta(hours=3), "new", END, START, False),
    ])
    sources = {"old": raw_df(spark, LAKE_BEFORE), "new": raw_df(spark, SOURCE)}
    whole = replay_load_requests(spark, reqs, sources.__getitem__, f"{scratch_dir}/a")
    got = {r["request_id"]: (r["action"], r["rows_written"], r["lake_rows"]) for r in whole.collect()}
    assert got == {1: ("loaded", 4, 4), 2: ("skipped", 0, 4), 3: ("merged", 4, 5), 4: ("rejected", 0, 5)}
    lake = f"{scratch_dir}/b"
    part = replay_load_requests(spark, reqs, sources.__getitem__, lake, stop_after=2)
    assert part.count() == 2
    resumed = replay_load_requests(spark, reqs, sources.__getitem__, lake)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, whole.collect()))
    assert state(spark, lake) == state(spark, f"{scratch_dir}/a")


def test_replay_stops_on_key_conflict(spark, scratch_dir):
    t0 = dt.datetime(2024, 5, 1, tzinfo=UTC)
    reqs = requests_df(spark, [
        (1, t0, "old", dt.date(2024, 3, 1), dt.date(2024, 4, 30), False),
        (2, t0 + dt.timedelta(hours=1), "bad", START, END, False),
        (3, t0 + dt.timedelta(hours=2), "new", START, END, False),
    ])
    sources = {"old": raw_df(spark, LAKE_BEFORE), "new": raw_df(spark, SOURCE),
               "bad": raw_df(spark, SOURCE + [dict(SOURCE[1], storage="Nominators")])}
    lake = f"{scratch_dir}/lake"
    with pytest.raises(KeyConflictError):
        replay_load_requests(spark, reqs, sources.__getitem__, lake)
    assert set(state(spark, lake)) == {"a", "b", "c", "d"}


def test_lake_files_keep_time_statistics(spark, scratch_dir):
    import glob

    import pyarrow.parquet as pq

    lake = f"{scratch_dir}/lake"
    incremental_ingest(spark, raw_df(spark, SOURCE), lake, START, END)
    files = glob.glob(f"{lake}/year=*/month=*/*.parquet")
    assert files
    for path in files:
        meta = pq.ParquetFile(path).metadata
        col = [meta.schema.column(i).name for i in range(meta.num_columns)].index("ts")
        assert meta.schema.column(col).physical_type == "INT64"
        assert meta.row_group(0).column(col).statistics.has_min_max
