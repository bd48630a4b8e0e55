"""Nomination pools: membership per snapshot and member flows between snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelake.operators.records import distinct_records, select_record_kind
from stakelake.schema import POOL_MEMBERS

POOL = "nominationpools_id"


def pool_member_rows(raw: DataFrame) -> DataFrame:
    """Distinct PoolMembers rows with a pool id."""
    rows = distinct_records(
        select_record_kind(raw, POOL_MEMBERS),
        ["address_ss58", "era", "ts", POOL, "member_bonded", "member_unbonded"],
    )
    return rows.where(F.col(POOL).isNotNull())


def pool_membership_by_snapshot(members: DataFrame) -> DataFrame:
    """Per (pool, era, ts): members, bonded sum, unbonding members and unbonded sum.

    One pool can hold a large share of all rows; the partial aggregation
    reduces it per map task before the shuffle.
    """
    return members.groupBy(POOL, "era", "ts").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("member_bonded").alias("bonded"),
        F.count_if(F.col("member_unbonded") > 0).cast("long").alias("unbonding_members"),
        F.sum("member_unbonded").alias("unbonded"),
    )


def pool_member_flows(members: DataFrame) -> DataFrame:
    """Members joining and leaving each pool between its consecutive snapshots (distinct ts).

    Snapshots are numbered per pool (a small table: one row per pool
    snapshot); membership is compared by a full outer join on
    (pool, snapshot number, member), so a large pool spreads over the join
    instead of being collected into one set.
    """
    snaps = members.groupBy(POOL, "ts").agg(F.max("era").alias("era"))
    w = Window.partitionBy(POOL).orderBy("ts")
    snaps = snaps.select(
        POOL, "ts", "era", F.row_number().over(w).alias("idx"), F.lag("ts").over(w).alias("prev_ts")
    )
    m = members.select(POOL, "ts", "address_ss58").distinct().join(
        snaps.select(POOL, "ts", "idx"), [POOL, "ts"]
    )
    cur = m.select(POOL, "idx", "address_ss58", F.lit(True).alias("in_cur"))
    prev = m.select(POOL, (F.col("idx") + 1).alias("idx"), "address_ss58", F.lit(True).alias("in_prev"))
    both = cur.join(prev, [POOL, "idx", "address_ss58"], "full")
    in_cur = F.coalesce("in_cur", F.lit(False))
    in_prev = F.coalesce("in_prev", F.lit(False))
    flows = both.groupBy(POOL, "idx").agg(
        F.count_if(in_cur & ~in_prev).cast("long").alias("joined_cnt"),
        F.count_if(in_prev & ~in_cur).cast("long").alias("left_cnt"),
        F.count_if(in_cur).cast("long").alias("members"),
    )
    return (
        snaps.where(F.col("idx") > 1)
        .join(flows, [POOL, "idx"])
        .select(POOL, "era", "ts", "prev_ts", "joined_cnt", "left_cnt", "members")
    )
