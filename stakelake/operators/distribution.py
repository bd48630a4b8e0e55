"""Per-snapshot distribution statistics of stake and yield across validators.

Ranking-based statistics (rank, Nakamoto coefficient, Gini) need the
snapshot's active rows in order, so they window over (era, ts); one
snapshot holds one row per validator of the active set, which the protocol
bounds. Everything else is a partially aggregated groupBy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SNAPSHOT = ["era", "ts"]


def stake_rank_per_snapshot(active_rows: DataFrame) -> DataFrame:
    """Rank by stake within the snapshot (1 + rows with strictly more stake) and the set size."""
    w = Window.partitionBy(*SNAPSHOT).orderBy(F.desc("validator_total"))
    return active_rows.select(
        F.col("address_ss58").alias("validator"),
        "era",
        "ts",
        "validator_total",
        F.rank().over(w).cast("long").alias("stake_rank"),
        F.count(F.lit(1)).over(Window.partitionBy(*SNAPSHOT)).alias("active_in_snapshot"),
    )


def nakamoto_coefficient(active_rows: DataFrame) -> DataFrame:
    """Fewest validators whose combined stake exceeds a third of the snapshot's active stake."""
    w = Window.partitionBy(*SNAPSHOT).orderBy(F.desc("validator_total"))
    ranked = active_rows.select(
        *SNAPSHOT,
        "validator_total",
        F.row_number().over(w).alias("n"),
        F.sum("validator_total").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
    )
    totals = active_rows.groupBy(*SNAPSHOT).agg(
        F.sum("validator_total").alias("total_stake"), F.count(F.lit(1)).alias("active_cnt")
    )
    crossing = (
        ranked.join(F.broadcast(totals), SNAPSHOT)
        .where(F.col("cum") > F.col("total_stake") / 3)
        .groupBy(*SNAPSHOT)
        .agg(F.min("n").cast("long").alias("nakamoto"))
    )
    return totals.join(crossing, SNAPSHOT, "left").select(
        *SNAPSHOT,
        "total_stake",
        "active_cnt",
        F.when(F.col("total_stake") != 0, F.col("nakamoto")).alias("nakamoto"),
    )


def stake_gini_by_snapshot(active_rows: DataFrame) -> DataFrame:
    """Gini coefficient of active stake per snapshot.

    With the n values sorted ascending, the sum of |x_i - x_j| over ordered
    pairs equals 2 * sum_i (2i - n - 1) x_(i), so one ordered pass replaces
    the pairwise sum.
    """
    w = Window.partitionBy(*SNAPSHOT).orderBy("validator_total")
    weighted = active_rows.select(
        *SNAPSHOT,
        "validator_total",
        F.row_number().over(w).alias("i"),
        F.count(F.lit(1)).over(Window.partitionBy(*SNAPSHOT)).alias("n"),
    )
    agg = weighted.groupBy(*SNAPSHOT).agg(
        F.count(F.lit(1)).alias("active_cnt"),
        F.avg("validator_total").alias("mean_stake"),
        F.sum((2 * F.col("i") - F.col("n") - 1) * F.col("validator_total")).alias("s"),
    )
    n = F.col("active_cnt").cast("double")
    gini = F.when(F.col("active_cnt") == 1, F.lit(0.0)).otherwise(
        F.try_divide(2 * F.col("s"), 2 * n * n * F.col("mean_stake"))
    )
    return agg.select(
        *SNAPSHOT,
        "active_cnt",
        "mean_stake",
        F.when(F.col("mean_stake") != 0, gini).alias("gini"),
    )


def network_yield_by_snapshot(metrics: DataFrame) -> DataFrame:
    """Per snapshot over rows with a gross yield: count, simple mean and stake-weighted mean."""
    rows = metrics.where(F.col("validator_staking_apr").isNotNull())
    agg = rows.groupBy(*SNAPSHOT).agg(
        F.count(F.lit(1)).alias("row_cnt"),
        F.avg("validator_staking_apr").alias("simple_mean_apr"),
        F.sum(F.col("validator_staking_apr") * F.col("validator_total")).alias("_w"),
        F.sum("validator_total").alias("_t"),
    )
    return agg.select(
        *SNAPSHOT,
        "row_cnt",
        "simple_mean_apr",
        F.try_divide(F.col("_w"), F.when(F.col("_t") != 0, F.col("_t"))).alias("stake_weighted_apr"),
    )


def yield_by_commission(metrics: DataFrame) -> DataFrame:
    """Per distinct commission value: rows, mean gross and mean effective yield."""
    return (
        metrics.where(F.col("validator_commission").isNotNull())
        .groupBy("validator_commission")
        .agg(
            F.count(F.lit(1)).alias("row_cnt"),
            F.avg("validator_staking_apr").alias("mean_apr"),
            F.avg("validator_effective_staking_apr").alias("mean_effective_apr"),
        )
    )


def reward_rate_by_snapshot(active_rows: DataFrame) -> DataFrame:
    """Per snapshot over paid rows with points: reward per era point, and its per-row range."""
    paid = active_rows.where(
        F.col("validator_staking_rewards").isNotNull() & F.col("validator_reward_points").isNotNull()
    )
    rate = F.when(
        F.col("validator_reward_points") > 0,
        F.col("validator_staking_rewards") / F.col("validator_reward_points"),
    )
    agg = paid.groupBy(*SNAPSHOT).agg(
        F.count(F.lit(1)).alias("paid_rows"),
        F.sum("validator_staking_rewards").alias("total_rewards"),
        F.sum("validator_reward_points").alias("total_points"),
        F.min(rate).alias("min_rate"),
        F.max(rate).alias("max_rate"),
    )
    return agg.select(
        *SNAPSHOT,
        "paid_rows",
        "total_rewards",
        F.col("total_points").cast("long"),
        F.try_divide(
            F.col("total_rewards"), F.when(F.col("total_points") != 0, F.col("total_points"))
        ).alias("reward_per_point"),
        "min_rate",
        "max_rate",
    )


def yield_outliers(metrics: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Rows whose gross yield is more than `threshold` MADs from the snapshot's median.

    Median and MAD are exact (`median` interpolates the two middle values of
    an even count). Both per-snapshot tables have one row per snapshot and
    are broadcast back.
    """
    value = "validator_staking_apr"
    rows = metrics.where(F.col(value).isNotNull()).select("validator", *SNAPSHOT, value)
    med = rows.groupBy(*SNAPSHOT).agg(F.median(value).alias("median_apr"))
    dev = rows.join(F.broadcast(med), SNAPSHOT).withColumn(
        "_dev", F.abs(F.col(value) - F.col("median_apr"))
    )
    mad = dev.groupBy(*SNAPSHOT).agg(F.median("_dev").alias("mad"))
    return (
        dev.join(F.broadcast(mad), SNAPSHOT)
        .where((F.col("mad") > 0) & (F.col("_dev") > threshold * F.col("mad")))
        .select("validator", *SNAPSHOT, value, "median_apr", "mad")
    )
