"""Approximate aggregates, the forecast quality bar and the clusters, checked against exact answers."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stakelake.operators import approx
from stakelake.operators.forecast import next_era_apr_forecast
from stakelake.operators.nominations import distinct_backers_per_validator, nomination_edges
from stakelake.operators.validators import active_staker_rows, staker_rows, validator_era_metrics
from stakelake.sources.tables import read_stakings
from tests.conftest import data_root


@pytest.fixture(scope="module")
def raw(spark):
    return read_stakings(spark, f"{data_root()}/sf0.01")


def test_distinct_backers_estimate_bounds(spark, raw):
    edges = nomination_edges(raw)
    exact = {r["validator"]: r["distinct_nominators"] for r in distinct_backers_per_validator(edges).collect()}
    est = {r["validator"]: r["approx_distinct_nominators"] for r in approx.approx_distinct_backers(edges).collect()}
    assert set(est) == set(exact)
    for v, n in exact.items():
        if n <= 100:
            assert est[v] == n
        assert abs(est[v] - n) <= 0.05 * n


def test_distinct_estimate_on_a_large_group(spark):
    # Made-up edges: one validator named by 200,000 different nominators.
    edges = spark.range(200_000).select(
        F.col("id").cast("string").alias("nominator"), F.lit("HOT").alias("target")
    )
    est = approx.approx_distinct_backers(edges).first()["approx_distinct_nominators"]
    assert abs(est - 200_000) <= 0.05 * 200_000


def test_stake_quantiles_rank_bounds(spark, raw):
    active = active_staker_rows(raw)
    got = {(r["era"], r["ts"]): r for r in approx.approx_stake_quantiles(active).collect()}
    values = {}
    for r in active.select("era", "ts", "validator_total").collect():
        values.setdefault((r["era"], r["ts"]), []).append(r["validator_total"])
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key]["active_cnt"] == n
        tol = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = math.ceil(q * n)
            allowed = set(vals[max(0, rank - 1 - tol): rank + tol])
            assert got[key][col] in allowed


def test_top_targets_bounds(spark, raw):
    edges = nomination_edges(raw).where(F.col("target").isNotNull())
    counts = {r["target"]: r["count"] for r in edges.groupBy("target").count().collect()}
    total = sum(counts.values())
    top = approx.approx_top_targets(nomination_edges(raw)).collect()
    assert len(top) == min(20, len(counts))
    c20 = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    listed = {r["validator"] for r in top}
    for r in top:
        assert abs(r["approx_edges"] - counts[r["validator"]]) <= 0.001 * total
        assert counts[r["validator"]] >= c20 - 0.002 * total
    for v, c in counts.items():
        if c > c20 + 0.002 * total:
            assert v in listed


def test_forecast_beats_last_value(spark, raw):
    metrics = validator_era_metrics(staker_rows(raw))
    fc = next_era_apr_forecast(metrics)
    series = metrics.groupBy("validator", "era").agg(
        F.avg("validator_effective_staking_apr").alias("v")
    ).where(F.col("v").isNotNull())
    latest = metrics.agg(F.max("era")).first()[0]
    w = Window.partitionBy("validator").orderBy("era")
    evals = series.withColumn("prev", F.lag("v").over(w)).where(
        F.col("prev").isNotNull() & (F.col("era") > latest - 5)
    )
    joined = evals.join(fc, ["validator", "era"], "left")
    r = joined.agg(
        F.count("predicted_effective_apr").alias("n"),
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("predicted_effective_apr") - F.col("v"))).alias("mae"),
        F.avg(F.abs(F.col("prev") - F.col("v"))).alias("naive"),
    ).first()
    assert r["n"] == r["rows"] > 0
    assert r["mae"] <= r["naive"]
    upcoming = fc.where(F.col("era") == latest + 1).count()
    assert upcoming == series.select("validator").distinct().count()
