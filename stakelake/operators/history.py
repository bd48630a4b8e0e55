"""Per-validator histories over snapshots: changes, periods, streaks and rolling yields.

Windows here are partitioned by validator (or nominator): a partition holds
one row per snapshot of one account, so its size follows the calendar, not
the network, and no hot key can concentrate a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelake.functions.time import utc_date


def in_order(value, window, what, ts_col: str = "ts"):
    """`value`, but two rows of the ordered window with one ts fail the job: their order is unknown.

    Use it for a column or condition that the result needs, or the check is optimized away.
    """
    error = F.raise_error(F.concat(F.lit("two rows with one ts for "), F.col(what).cast("string")))
    return F.when(F.lag(ts_col).over(window) == F.col(ts_col), error).otherwise(value)


def validator_stake_changes(metrics: DataFrame) -> DataFrame:
    """Per validator row: the previous row's ts and stake, and the change in stake."""
    w = Window.partitionBy("validator").orderBy("ts")
    return metrics.select(
        "validator",
        "era",
        "ts",
        in_order(F.lag("ts").over(w), w, "validator").alias("prev_ts"),
        "validator_total",
        F.lag("validator_total").over(w).alias("prev_total"),
    ).withColumn("stake_change", F.col("validator_total") - F.col("prev_total"))


def commission_change_events(metrics: DataFrame) -> DataFrame:
    """Rows whose commission and the previous row's commission are both set and differ."""
    w = Window.partitionBy("validator").orderBy("ts")
    previous = F.lag("validator_commission").over(w)
    changed = F.coalesce(previous != F.col("validator_commission"), F.lit(False))
    return (
        metrics.select(
            "validator", "era", "ts", previous.alias("prev_commission"), "validator_commission",
            in_order(changed, w, "validator").alias("_changed"),
        )
        .where("_changed")
        .drop("_changed")
    )


def commission_periods(metrics: DataFrame) -> DataFrame:
    """Maximal runs of consecutive rows (non-NULL commission, by ts) at one commission."""
    rows = metrics.where(F.col("validator_commission").isNotNull())
    w = Window.partitionBy("validator").orderBy("ts")
    starts = rows.withColumn(
        "_new",
        in_order(
            F.when(F.lag("validator_commission").over(w) == F.col("validator_commission"), 0).otherwise(1),
            w, "validator",
        ),
    )
    grouped = starts.withColumn(
        "_period", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return grouped.groupBy("validator", "_period").agg(
        F.first("validator_commission").alias("validator_commission"),
        F.min_by("era", "ts").alias("from_era"),
        F.min("ts").alias("from_ts"),
        F.max_by("era", "ts").alias("to_era"),
        F.max("ts").alias("to_ts"),
        F.count(F.lit(1)).alias("row_cnt"),
    ).drop("_period")


def validator_active_streaks(active_rows: DataFrame) -> DataFrame:
    """Per validator: active eras, and the longest run of consecutive era numbers (earliest wins)."""
    eras = active_rows.select(F.col("address_ss58").alias("validator"), "era").distinct()
    w = Window.partitionBy("validator").orderBy("era")
    runs = eras.withColumn("_run", F.col("era") - F.row_number().over(w))
    spans = runs.groupBy("validator", "_run").agg(
        F.min("era").alias("start"), F.max("era").alias("stop"), F.count(F.lit(1)).alias("len")
    )
    # Longest first; among equals the earliest start (smallest start => largest -start).
    best = spans.groupBy("validator").agg(
        F.sum("len").alias("active_eras"),
        F.max(F.struct(F.col("len"), (-F.col("start")).alias("neg_start"), F.col("stop"))).alias("b"),
    )
    return best.select(
        "validator",
        F.col("active_eras").cast("long"),
        F.col("b.len").cast("long").alias("longest_streak"),
        (-F.col("b.neg_start")).alias("streak_start_era"),
        F.col("b.stop").alias("streak_end_era"),
    )


def rolling_effective_apr(metrics: DataFrame, eras: int = 7) -> DataFrame:
    """Mean of the validator's non-NULL effective yields over eras [era - eras + 1, era].

    A range frame on the era number: every snapshot of those eras counts,
    including later snapshots of the current era.
    """
    w = Window.partitionBy("validator").orderBy("era").rangeBetween(-(eras - 1), 0)
    value = "validator_effective_staking_apr"
    return metrics.select(
        "validator",
        "era",
        "ts",
        F.avg(value).over(w).alias("rolling_effective_apr"),
        F.count(value).over(w).alias("rolling_values"),
    )


def validator_lifetime_summary(metrics: DataFrame) -> DataFrame:
    """Per validator over all snapshots: era span, activity, rewards, mean yield, commission range."""
    return metrics.groupBy("validator").agg(
        F.min("era").alias("first_era"),
        F.max("era").alias("last_era"),
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if("validator_is_active").cast("long").alias("active_snapshots"),
        F.sum("validator_staking_rewards").alias("total_rewards"),
        F.avg("validator_effective_staking_apr").alias("mean_effective_apr"),
        F.min("validator_commission").alias("min_commission"),
        F.max("validator_commission").alias("max_commission"),
    )


def daily_staking_totals(active_rows: DataFrame) -> DataFrame:
    """Per UTC date with active rows: eras, snapshots, active rows, total stake and rewards."""
    rows = active_rows.withColumn("date", utc_date("ts"))
    per_snapshot = rows.groupBy("date", "era", "ts").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("validator_total").alias("stake"),
        F.sum("validator_staking_rewards").alias("rewards"),
    )
    return per_snapshot.groupBy("date").agg(
        F.countDistinct("era").alias("eras"),
        F.countDistinct("ts").alias("snapshots"),
        F.sum("n").cast("long").alias("active_rows"),
        F.sum("stake").alias("total_stake"),
        F.sum("rewards").alias("total_rewards"),
    )


def active_set_changes(active_rows: DataFrame) -> DataFrame:
    """Per era with active rows: active set size, validators entering and leaving vs era - 1."""
    cur = active_rows.select("era", F.col("address_ss58").alias("v")).distinct()
    prev = cur.select((F.col("era") + 1).alias("era"), "v")
    both = cur.withColumn("in_cur", F.lit(True)).join(
        prev.withColumn("in_prev", F.lit(True)), ["era", "v"], "full"
    )
    in_cur = F.coalesce("in_cur", F.lit(False))
    in_prev = F.coalesce("in_prev", F.lit(False))
    counts = both.groupBy("era").agg(
        F.count_if(in_cur).cast("long").alias("active_cnt"),
        F.count_if(in_cur & ~in_prev).cast("long").alias("entered_cnt"),
        F.count_if(in_prev & ~in_cur).cast("long").alias("exited_cnt"),
    )
    return counts.where(F.col("active_cnt") > 0)


def top_by_recent_yield(metrics: DataFrame, eras: int = 7, k: int = 10) -> DataFrame:
    """The k validators with the best mean effective yield over the latest `eras` eras.

    The latest era is a scalar subquery, so no row reaches the driver and no
    cross join is planned.
    """
    latest = metrics.select(F.max("era")).scalar()
    value = "validator_effective_staking_apr"
    recent = metrics.where(F.col("era") > latest - eras)
    per_validator = (
        recent.groupBy("validator")
        .agg(
            F.avg(value).alias("mean_effective_apr"),
            F.count(value).alias("value_cnt"),
            F.max("validator_commission").alias("max_commission"),
        )
        .where(F.col("value_cnt") > 0)
    )
    order = [F.desc("mean_effective_apr"), "validator"]
    top = per_validator.orderBy(*order).limit(k)
    return top.withColumn(
        "position", F.row_number().over(Window.orderBy(*order)).cast("long")
    ).select("position", "validator", "mean_effective_apr", "value_cnt", "max_commission")
