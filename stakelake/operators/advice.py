"""What nominators can act on: raised commissions, and whether picking by recent yield pays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelake.operators.records import select_record_kind
from stakelake.schema import ERAS_STAKERS


def commission_raised_after_nomination(edges: DataFrame, stakings: DataFrame) -> DataFrame:
    """Nominations whose validator charged more in a later era than when the nomination was set.

    `edges` are nomination edges with `submitted_in`; `stakings` holds the validators' rows. The
    base is the last era up to `submitted_in` with a known commission, else the first one. The
    earliest raise up to the nomination's last era is reported.
    """
    nominations = (
        edges.where(F.col("submitted_in").isNotNull() & F.col("target").isNotNull())
        .groupBy("nominator", F.col("target").alias("validator"), "submitted_in")
        .agg(F.max("era").alias("last_era"))
    )
    by_era = (
        select_record_kind(stakings, ERAS_STAKERS)
        .where(F.col("validator_commission").isNotNull())
        .groupBy(F.col("address_ss58").alias("validator"), "era")
        .agg(F.max(F.struct("ts", "validator_commission"))["validator_commission"].alias("commission"))
    )
    # One entry per era, so a validator's history stays as short as the calendar.
    histories = by_era.groupBy("validator").agg(
        F.array_sort(F.collect_list(F.struct("era", "commission"))).alias("history")
    )
    # One pass: the last entry up to the nomination (or the first) is the base, the first higher one after it the raise.
    entry = "struct<era: bigint, commission: double>"

    def follow(found, h):
        is_base = found["base"].isNull() | (h["era"] <= F.col("submitted_in"))
        is_raise = ~is_base & found["raised"].isNull() & (h["era"] <= F.col("last_era")) & (
            h["commission"] > found["base"]["commission"]
        )
        return F.struct(
            F.when(is_base, h).otherwise(found["base"]).alias("base"),
            F.when(is_raise, h).otherwise(found["raised"]).alias("raised"),
        )

    none = F.lit(None).cast(entry)
    found = F.aggregate(F.col("history").cast(f"array<{entry}>"), F.struct(none.alias("base"), none.alias("raised")), follow)
    return (
        nominations.join(histories, "validator")
        .withColumn("found", found)
        .select("*", "found.base", "found.raised")
        .where(F.col("raised").isNotNull())
        .select(
            "nominator",
            "validator",
            "submitted_in",
            "last_era",
            F.col("base.commission").alias("old_commission"),
            F.col("raised.era").alias("raised_era"),
            F.col("raised.commission").alias("new_commission"),
        )
    )


def backtest_top_yield_picks(metrics: DataFrame, eras: int = 7, k: int = 10) -> DataFrame:
    """Per era: how the k validators with the best mean yield of the `eras` eras before did in it,
    against all validators. The picks for an era use only earlier eras."""
    yields = (
        metrics.groupBy("validator", "era")
        .agg(F.avg("validator_effective_staking_apr").alias("y"))
        .where(F.col("y").isNotNull())
    )
    network = yields.groupBy("era").agg(F.avg("y").alias("network_yield"))
    scores = (
        yields.select("validator", "y", F.explode(F.sequence(F.col("era") + 1, F.col("era") + eras)).alias("era"))
        .groupBy("validator", "era")
        .agg(F.avg("y").alias("score"))
    )
    best = Window.partitionBy("era").orderBy(F.desc("score"), "validator")
    picks = scores.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k).select("validator", "era")
    return (
        picks.join(yields, ["validator", "era"], "left")
        .groupBy("era")
        .agg(F.count(F.lit(1)).alias("picks"), F.count("y").alias("picks_with_yield"), F.avg("y").alias("picked_yield"))
        .join(network, "era")
    )
