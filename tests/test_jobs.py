"""Jobs that write tables: what they store equals what the operators compute."""

import datetime as dt

import pytest

from stakelake.operators import reports
from stakelake.operators.validators import build_mart
from stakelake.plans.dashboards import refresh_leaderboard, refresh_validator_status
from stakelake.plans.mart import refresh_mart_months, store_mart
from stakelake.plans.replay import replay_load_requests
from stakelake.sources.lake import lake_scan, lake_scan_glob
from stakelake.sources.versions import current_folder
from tests.compare import assert_same_spark_rows
from tests.fixtures import  raw_df, two_eras_rows

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def raw(spark):
    return raw_df(spark, two_eras_rows())


def test_leaderboard_tables_round_trip(spark, raw, scratch_dir):
    mart = build_mart(raw)
    start, end = dt.date(2024, 3, 31), dt.date(2024, 4, 1)
    summary = {r["output"]: r for r in refresh_leaderboard(spark, mart, start, end, scratch_dir, k=2).collect()}
    assert set(summary) == {
        "top_commission", "bottom_commission", "nominators_vs_stake", "apr_pivot",
        "active_inactive_by_date", "reward_share_pct", "top_normalized_apr_with_other",
    }
    stored = spark.read.parquet(summary["reward_share_pct"]["path"])
    assert_same_spark_rows(stored, reports.reward_share_pct(mart, 2))
    assert summary["nominators_vs_stake"]["rows"] == 9


def test_status_tables_round_trip(spark, raw, scratch_dir):
    mart = build_mart(raw)
    summary = {r["output"]: r for r in refresh_validator_status(
        spark, mart, dt.date(2024, 4, 1), dt.date(2024, 3, 31), dt.date(2024, 4, 1), scratch_dir
    ).collect()}
    trend = spark.read.parquet(summary["avg_stake_trend"]["path"])
    assert_same_spark_rows(trend, reports.avg_stake_trend(mart))
    day = spark.read.parquet(summary["avg_stake_snapshot"]["path"]).collect()
    assert [(r["era"], r["avg_total_stake"]) for r in day] == [(101, 2500.0)]


def test_stored_mart_refreshes_by_month(spark, raw, scratch_dir):
    import os

    from stakelake.plans.ingest import incremental_ingest

    lake, target = f"{scratch_dir}/lake", f"{scratch_dir}/mart"
    incremental_ingest(spark, raw, lake, dt.date(2024, 3, 1), dt.date(2024, 4, 30))
    assert_same_spark_rows(store_mart(spark, lake_scan(spark, lake), target), build_mart(raw))
    march = f"{current_folder(spark, target)}/year=2024/month=3"
    before = {f: os.path.getmtime(f"{march}/{f}") for f in os.listdir(march)}
    # A made-up late correction of era 101 (April) merged into the lake.
    fix = [dict(r, validator_staking_rewards=50.0) for r in two_eras_rows()
           if r["era"] == 101 and r["storage"] == "ErasStakers"]
    res = incremental_ingest(spark, raw_df(spark, fix), lake, dt.date(2024, 4, 1), dt.date(2024, 4, 1), force=True)
    assert res.months == ((2024, 4),)
    refreshed = refresh_mart_months(spark, lake, target, res.months)
    rebuilt = build_mart(lake_scan(spark, lake))
    assert_same_spark_rows(refreshed, rebuilt)
    assert refreshed.where("era = 101 AND validator_staking_rewards = 50.0").count() == 2
    assert {f: os.path.getmtime(f"{march}/{f}") for f in os.listdir(march)} == before


def test_mart_from_replayed_lake(spark, raw, scratch_dir):
    reqs = spark.createDataFrame(
        [(1, dt.datetime(2024, 5, 1, tzinfo=UTC), "raw", dt.date(2024, 3, 31), dt.date(2024, 3, 31), False),
         (2, dt.datetime(2024, 5, 2, tzinfo=UTC), "raw", dt.date(2024, 4, 1), dt.date(2024, 4, 1), False)],
        "request_id long, requested_at timestamp, source_table string, window_start date, "
        "window_end date, force boolean",
    )
    lake = f"{scratch_dir}/lake"
    out = replay_load_requests(spark, reqs, lambda _: raw, lake)
    assert [r["action"] for r in out.orderBy("request_id").collect()] == ["loaded", "merged"]
    assert_same_spark_rows(build_mart(lake_scan(spark, lake)), build_mart(raw))
    glob = lake_scan_glob(spark, f"{lake}/*/*/*.parquet", lake)
    assert glob.count() == lake_scan(spark, lake).count()
    assert {"year", "month"} <= set(glob.columns)
