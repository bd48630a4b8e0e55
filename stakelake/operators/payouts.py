"""What validators and their backers are paid, and how late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelake.operators.exposure import backers
from stakelake.operators.ingest import add_calendar_columns
from stakelake.operators.nominations import nomination_edges
from stakelake.operators.records import select_record_kind
from stakelake.schema import ERAS_STAKERS, VALIDATORS

SNAPSHOT = ["address_ss58", "era", "ts"]


def validator_payout_delay(raw: DataFrame, revised: DataFrame) -> DataFrame:
    """Per validator: active snapshots without a reward, those that a re-extract shows paid, and the
    eras between such a snapshot and the end of the re-extract."""
    reward = F.col("validator_staking_rewards")
    first = select_record_kind(raw, ERAS_STAKERS).groupBy(*SNAPSHOT).agg(
        F.max(F.col("validator_total").isNotNull()).alias("active"), F.max(reward.isNotNull()).alias("paid")
    )
    later = (
        select_record_kind(revised, ERAS_STAKERS)
        .where(reward.isNotNull())
        .select(*SNAPSHOT, F.lit(True).alias("paid_later"))
        .distinct()
    )
    latest = revised.select(F.max("era")).scalar()
    delays = (
        first.where("active AND NOT paid")
        .join(later, SNAPSHOT, "left")
        .select("address_ss58", F.when(F.col("paid_later"), latest - F.col("era")).alias("delay"))
    )
    return delays.groupBy(F.col("address_ss58").alias("validator")).agg(
        F.count(F.lit(1)).alias("unpaid_snapshots"),
        F.count("delay").alias("paid_later"),
        F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"),
        F.avg("delay").alias("mean_delay"),
    )


def nominator_payouts(rows: DataFrame) -> DataFrame:
    """Per backer and UTC month: the eras and validators that paid it, and its share of their rewards.

    A backer's share of a validator's reward after commission is its part of the exposure's total.
    An era pays once, by the validator's latest snapshot in it; two rows at that time fail the job.
    """
    paid = select_record_kind(rows, ERAS_STAKERS).where(
        F.col("validator_staking_rewards").isNotNull() & F.col("validator_commission").isNotNull()
    )
    w = Window.partitionBy("address_ss58", "era").orderBy(F.desc("ts"))
    latest = F.row_number().over(w) == 1
    error = F.raise_error(F.concat(F.lit("two rows with one ts for "), F.col("address_ss58")))
    once = paid.withColumn("_last", F.when(latest & (F.lead("ts").over(w) == F.col("ts")), error).otherwise(latest))
    net = (1 - F.col("validator_commission")) * F.col("validator_staking_rewards")
    shares = (
        backers(add_calendar_columns(once.where("_last")).withColumn("net", net), ["address_ss58", "era", "year", "month", "net"])
        .where("who IS NOT NULL AND value IS NOT NULL AND total != 0")
        .withColumn("reward", F.col("net") * F.col("value") / F.col("total"))
    )
    return shares.groupBy(F.col("who").alias("backer"), "year", "month").agg(
        F.countDistinct("era").alias("eras"),
        F.countDistinct("address_ss58").alias("validators"),
        F.sum("reward").alias("reward"),
    )


def commission_above_declared(rows: DataFrame) -> DataFrame:
    """Per payout: the commission taken, the one last declared before it, and what the difference is worth.

    An era pays once, by the validator's latest snapshot in it; two payouts at that time fail the job. In
    force is the latest declaration up to the payout's time, the highest of several at that time. Payouts and
    declarations of a validator are laid in one order of time, where each payout looks back to the last
    declaration, so nothing is matched pair by pair.
    """
    validator, commission = F.col("address_ss58").alias("validator"), F.col("validator_commission")
    paid = select_record_kind(rows, ERAS_STAKERS).where(
        F.col("validator_staking_rewards").isNotNull() & commission.isNotNull()
    )
    at_time = paid.groupBy(validator, "era", "ts").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("validator_commission").alias("charged_commission"),
        F.first("validator_staking_rewards").alias("reward"),
    )
    last = F.max(F.struct("ts", "n", "charged_commission", "reward")).alias("last")
    error = F.raise_error(F.concat(F.lit("two payouts with one ts for "), F.col("validator")))
    payouts = at_time.groupBy("validator", "era").agg(last).select(
        "validator", "era", F.when(F.col("last.n") > 1, error).otherwise(F.col("last.ts")).alias("ts"),
        "last.charged_commission", "last.reward", F.lit(True).alias("is_payout"),
    )
    declared = select_record_kind(rows, VALIDATORS).where(commission.isNotNull()).groupBy(validator, "ts").agg(
        F.max(commission).alias("declared_commission")
    )
    notes = declared.select("validator", "ts", F.struct("ts", "declared_commission").alias("declared"), F.lit(False).alias("is_payout"))
    w = Window.partitionBy("validator").orderBy("ts", "is_payout").rowsBetween(Window.unboundedPreceding, 0)
    looked_back = payouts.unionByName(notes, allowMissingColumns=True).withColumn(
        "declared", F.last("declared", ignorenulls=True).over(w)
    )
    difference = F.col("charged_commission") - F.col("declared.declared_commission")
    return looked_back.where("is_payout").select(
        "validator", "era", "ts", "charged_commission", F.col("declared.ts").alias("declared_ts"),
        "declared.declared_commission", (difference * F.col("reward")).alias("extra_reward"),
    )


def nominator_idle_eras(rows: DataFrame) -> DataFrame:
    """Per nominator: the eras in which it nominates, and those of them in which its stake backs no validator.

    `idle_without_active_target` counts idle eras in which none of its targets was active, and
    `last_backing_era` is the latest nominated era in which it backs. All snapshots of an era count together.
    """
    # What is asked of the targets is whether any was active, so a target named again changes nothing.
    chosen = nomination_edges(rows, copies=False).where("target IS NOT NULL").select("nominator", "era", "target")
    stakers = select_record_kind(rows, ERAS_STAKERS)
    active = stakers.where("validator_total IS NOT NULL").select(
        "era", F.col("address_ss58").alias("target"), F.lit(True).alias("active")
    ).distinct()
    backing = backers(stakers, ["era"]).where("value > 0").select(
        "era", F.col("who").alias("nominator"), F.lit(True).alias("backs")
    ).distinct()
    eras = (
        chosen.join(active, ["era", "target"], "left")
        .groupBy("nominator", "era")
        .agg(F.count("active").alias("active_targets"))
        .join(backing, ["era", "nominator"], "left")
    )
    idle = F.col("backs").isNull()
    return eras.groupBy("nominator").agg(
        F.count(F.lit(1)).alias("nominated_eras"),
        F.count_if(idle).alias("idle_eras"),
        F.count_if(idle & (F.col("active_targets") == 0)).alias("idle_without_active_target"),
        F.max(F.when(~idle, F.col("era"))).alias("last_backing_era"),
    )
