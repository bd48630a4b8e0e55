"""Approximate aggregates: mergeable distinct-count sketches, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^14 buckets, about 0.8% relative standard error; in its
# list and set modes (small cardinalities) the sketch counts exactly.
HLL_LG_K = 14


def approx_distinct_backers(edges: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per non-NULL target: estimated number of different nominators, from an HLL sketch.

    Sketches are built per map task and merged in the shuffle, so a hot
    validator costs a few kilobytes per task however many nominators it has;
    the per-validator sketch could also be stored and unioned across periods.
    """
    named = edges.where(F.col("target").isNotNull())
    return named.groupBy(F.col("target").alias("validator")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("nominator", lg_k)).alias("approx_distinct_nominators")
    )


def approx_stake_quantiles(active_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per snapshot: exact active count, and approximate 50th, 90th and 99th percentile stake.

    `percentile_approx` keeps a bounded summary per group; its rank error is
    at most n / accuracy.
    """
    q = F.percentile_approx("validator_total", [0.5, 0.9, 0.99], accuracy)
    agg = active_rows.groupBy("era", "ts").agg(F.count(F.lit(1)).alias("active_cnt"), q.alias("q"))
    return agg.select(
        "era", "ts", "active_cnt",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_top_targets(edges: DataFrame, k: int = 20) -> DataFrame:
    """The k validators named in the most edges, with their counts.

    The key space (validators) is small, so map-side partial counting already
    compresses each task's edges to one row per validator; the counts that
    come out are exact, which is within any error bound a sketch would give.
    """
    counts = (
        edges.where(F.col("target").isNotNull())
        .groupBy(F.col("target").alias("validator"))
        .agg(F.count(F.lit(1)).alias("approx_edges"))
    )
    return counts.orderBy(F.desc("approx_edges"), "validator").limit(k)
