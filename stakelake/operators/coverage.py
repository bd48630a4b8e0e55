"""Consistency views across record kinds: network totals, exposures against nominations, pool commission."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelake.operators.exposure import exposure_backer_stakes
from stakelake.operators.history import in_order
from stakelake.operators.records import distinct_records

ERAS_TOTAL_STAKE = "ErasTotalStake"
BONDED_POOLS = "BondedPools"


def total_stake_reconciliation(raw: DataFrame) -> DataFrame:
    """Per snapshot: the network's total stake (ErasTotalStake) against the exported active stake.

    One grouped pass with conditional aggregates over both record kinds, so
    no join is needed. coverage is exported / network (NULL when the network
    total is missing or 0).
    """
    rows = distinct_records(
        raw.where(F.col("storage").isin("ErasStakers", ERAS_TOTAL_STAKE)),
        ["era", "ts", "validator_total", "total_staked"],
    )
    stakers = (F.col("storage") == "ErasStakers") & F.col("validator_total").isNotNull()
    agg = rows.groupBy("era", "ts").agg(
        F.max(F.when(F.col("storage") == ERAS_TOTAL_STAKE, F.col("total_staked"))).alias(
            "network_total_stake"
        ),
        F.sum(F.when(stakers, F.col("validator_total"))).alias("exported_stake"),
        F.count_if(stakers).cast("long").alias("active_cnt"),
    )
    return agg.select(
        "era",
        "ts",
        "network_total_stake",
        "exported_stake",
        "active_cnt",
        F.try_divide(
            F.col("exported_stake"), F.when(F.col("network_total_stake") != 0, F.col("network_total_stake"))
        ).alias("coverage"),
    )


def exposure_vs_nominations(raw: DataFrame, edges: DataFrame) -> DataFrame:
    """Per validator snapshot with an exposure list: backers, and how many of them nominated it.

    Backers come from the exposure's `others`; a backer counts as nominating
    when some nomination edge of that snapshot names the validator from that
    account. Stake sums are exact decimals of the raw integer amounts.

    Both kinds of pairs are grouped together instead of joined: there are
    several times as many nominations as backers, too many to broadcast.
    """
    pair = ["validator", "era", "ts", "who"]
    backers = exposure_backer_stakes(raw).select(
        *pair, F.lit(1).alias("backs"), F.col("value").cast("decimal(38,0)").alias("amount")
    )
    named = edges.where(F.col("target").isNotNull()).select(
        F.col("target").alias("validator"), "era", "ts", F.col("nominator").alias("who"),
        F.lit(0).alias("backs"), F.lit(None).cast("decimal(38,0)").alias("amount"),
    )
    pairs = backers.unionByName(named).groupBy(*pair).agg(
        F.sum("backs").alias("backs"), F.sum("amount").alias("amount"), (F.min("backs") == 0).alias("named")
    )
    # An unknown account or snapshot equals no other.
    nominating = F.col("named") & F.col("who").isNotNull() & F.col("era").isNotNull() & F.col("ts").isNotNull()
    return pairs.where("backs > 0").groupBy("validator", "era", "ts").agg(
        F.sum("backs").alias("backers"),
        F.coalesce(F.sum(F.when(nominating, F.col("backs"))), F.lit(0)).cast("long").alias("backers_nominating"),
        F.sum("amount").alias("backer_stake"),
        F.sum(F.when(nominating, F.col("amount"))).alias("backer_stake_nominating"),
    )


def pool_commission_history(raw: DataFrame) -> DataFrame:
    """Per nomination pool: maximal runs of consecutive snapshots (by ts) at one commission."""
    rows = distinct_records(
        raw.where(F.col("storage") == BONDED_POOLS),
        ["nominationpools_id", "era", "ts", "nominationpools_commission"],
    ).where(F.col("nominationpools_id").isNotNull() & F.col("nominationpools_commission").isNotNull())
    w = Window.partitionBy("nominationpools_id").orderBy("ts")
    c = "nominationpools_commission"
    same = F.when(F.lag(c).over(w) == F.col(c), 0).otherwise(1)
    flagged = rows.withColumn("_new", in_order(same, w, "nominationpools_id"))
    grouped = flagged.withColumn("_p", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy("nominationpools_id", "_p").agg(
        F.first(c).alias(c),
        F.min_by("era", "ts").alias("from_era"),
        F.min("ts").alias("from_ts"),
        F.max_by("era", "ts").alias("to_era"),
        F.max("ts").alias("to_ts"),
        F.count(F.lit(1)).alias("row_cnt"),
    ).drop("_p")
