"""Validator snapshot metrics, per-snapshot reward summaries and the validator mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelake.functions.yields import (
    ERAS_PER_YEAR,
    effective_apr,
    normalized_apr,
    staking_apr,
)
from stakelake.operators.records import distinct_records, select_record_kind
from stakelake.schema import ERAS_STAKERS, MART_COLUMNS, MEASURES

METRIC_COLUMNS = (
    ["era", "ts", "validator", "validator_is_active"]
    + MEASURES
    + ["validator_staking_apr", "validator_effective_staking_apr"]
)
NORMALIZED_COLUMNS = METRIC_COLUMNS + [
    "avg_validator_staking_rewards",
    "validator_normalized_staking_apr",
]


def staker_rows(raw: DataFrame, extra=(), copies: bool = True) -> DataFrame:
    """Distinct ErasStakers rows pruned to id, snapshot and the six measures."""
    return distinct_records(
        select_record_kind(raw, ERAS_STAKERS),
        ["address_ss58", "era", "ts"] + MEASURES + list(extra),
        copies,
    )


def active_staker_rows(raw: DataFrame) -> DataFrame:
    """Distinct ErasStakers rows with a non-NULL stake: the active set."""
    return staker_rows(raw).where(F.col("validator_total").isNotNull())


def validator_snapshots(stakers: DataFrame) -> DataFrame:
    """Validator id, snapshot, activity flag (stake not NULL, so zero stake is active) and the six measures."""
    return stakers.select(
        "era",
        "ts",
        F.col("address_ss58").alias("validator"),
        F.col("validator_total").isNotNull().alias("validator_is_active"),
        *MEASURES,
    )


def validator_era_metrics(stakers: DataFrame, eras_per_year: int = ERAS_PER_YEAR) -> DataFrame:
    """One row per distinct ErasStakers row: activity flag, measures, gross and effective yield.

    Active means the stake is not NULL, so a zero stake is active.
    """
    return validator_snapshots(stakers).select(
        "*",
        staking_apr(eras_per_year=eras_per_year).alias("validator_staking_apr"),
        effective_apr(eras_per_year=eras_per_year).alias("validator_effective_staking_apr"),
    )


def era_reward_summary(stakers: DataFrame) -> DataFrame:
    """Per snapshot over active rows: total reward, active count and their quotient.

    The mean is total / count(*), so an active validator with a NULL reward
    lowers it. Partial aggregation leaves one small row per snapshot.
    """
    active = stakers.where(F.col("validator_total").isNotNull())
    agg = active.groupBy("era", "ts").agg(
        F.sum("validator_staking_rewards").alias("total_era_rewards"),
        F.count(F.lit(1)).alias("active_validator_cnt"),
    )
    return agg.select(
        "era",
        "ts",
        (F.col("total_era_rewards") / F.col("active_validator_cnt")).alias(
            "avg_validator_staking_rewards"
        ),
        "total_era_rewards",
        "active_validator_cnt",
    )


def attach_era_average(metrics: DataFrame, eras: DataFrame) -> DataFrame:
    """Left join on the exact snapshot adding only the era's average reward.

    The era table has one row per snapshot (its size follows the calendar,
    not the number of accounts), so it is broadcast and the metric rows are
    never shuffled for this join.
    """
    avg = eras.select("era", "ts", "avg_validator_staking_rewards")
    return metrics.join(F.broadcast(avg), ["era", "ts"], "left")


def validator_metrics_normalized(stakers: DataFrame, eras_per_year: int = ERAS_PER_YEAR) -> DataFrame:
    """Metrics plus the era's average reward and the normalized yield at that average."""
    metrics = validator_era_metrics(stakers, eras_per_year)
    joined = attach_era_average(metrics, era_reward_summary(stakers))
    return joined.select(
        *METRIC_COLUMNS,
        "avg_validator_staking_rewards",
        normalized_apr(eras_per_year=eras_per_year).alias("validator_normalized_staking_apr"),
    )


def validator_mart(nominations: DataFrame, augmented: DataFrame) -> DataFrame:
    """Left join from nominations to metrics on (validator, era, ts), plain equality.

    Nominations drive the mart: a validator nobody nominated is absent, and
    the NULL-target group stays with NULL metrics.
    """
    metrics = augmented.drop("avg_validator_staking_rewards")
    joined = nominations.join(metrics, ["validator", "era", "ts"], "left")
    return joined.select(*MART_COLUMNS)


def build_mart(raw: DataFrame, eras_per_year: int = ERAS_PER_YEAR,
               nominator_lists: bool = True, copies: bool = True) -> DataFrame:
    """Raw snapshot rows to the 16-column validator mart, as one lazy plan.

    With `nominator_lists=False` the `nominators` column is NULL and the
    nominations are only counted, for outputs that never show the lists.
    `copies=False` says that no row comes twice, as in a lake.
    """
    from stakelake.functions.time import utc_date
    from stakelake.operators.nominations import (
        nomination_counts,
        nomination_edges,
        validator_nominations,
    )

    edges = nomination_edges(raw, copies=copies)
    if nominator_lists:
        nominations = validator_nominations(edges)
    else:
        nominations = nomination_counts(edges).select(
            "validator", "era", "ts", utc_date("ts").alias("date"),
            F.lit(None).cast("string").alias("nominators"), "nominatorcnt",
        )
    augmented = validator_metrics_normalized(staker_rows(raw, copies=copies), eras_per_year)
    return validator_mart(nominations, augmented)
