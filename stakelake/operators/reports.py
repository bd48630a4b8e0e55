"""Leaderboard and validator-status outputs computed from the mart.

Each chart or table of the dashboards is a DataFrame here. Rankings use a
distributed top-k (`orderBy(...).limit(k)` plans as TakeOrderedAndProject),
never a global window, and the `Other` remainder is computed next to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelake.functions.keys import short_label


def mart_date_range(mart: DataFrame, start, end) -> DataFrame:
    """Mart rows with start <= date <= end (dates or date Columns)."""
    return mart.where(F.col("date").between(start, end))


def last_days(mart: DataFrame, days: int = 7) -> DataFrame:
    """Mart rows of the last `days` calendar days up to the greatest date present."""
    latest = mart.select(F.max("date")).scalar()
    return mart.where(
        (F.col("date") >= F.date_sub(latest, days - 1)) & (F.col("date") <= latest)
    )


def commission_rows(mart: DataFrame) -> DataFrame:
    """Rows with both a validator and a commission: the input of the commission tables."""
    return mart.where(F.col("validator").isNotNull() & F.col("validator_commission").isNotNull())


def nominators_vs_stake(mart: DataFrame) -> DataFrame:
    """One (nominatorcnt, validator_total) point per mart row; NULL stakes kept."""
    return mart.select("nominatorcnt", "validator_total")


def date_bounds(mart: DataFrame) -> DataFrame:
    """Earliest and latest non-NULL date."""
    return mart.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def avg_stake_snapshot(mart: DataFrame, day) -> DataFrame:
    """Per era with rows on `day`: mean validator_total (NULLs ignored)."""
    return (
        mart.where(F.col("date") == day)
        .groupBy("era")
        .agg(F.avg("validator_total").alias("avg_total_stake"))
    )


def avg_stake_trend(mart: DataFrame, start=None, end=None) -> DataFrame:
    """Per (era, date) in the range: mean validator_total, ordered by date then era."""
    rows = mart if start is None else mart_date_range(mart, start, end)
    return (
        rows.groupBy("era", "date")
        .agg(F.avg("validator_total").alias("avg_total_stake"))
        .orderBy("date", "era")
    )


def active_inactive_by_date(mart: DataFrame) -> DataFrame:
    """Per date: rows with a true activity flag, and all other rows (false or NULL)."""
    active = F.coalesce(F.col("validator_is_active"), F.lit(False))
    return mart.groupBy("date").agg(
        F.count_if(active).cast("long").alias("active_cnt"),
        F.count_if(~active).cast("long").alias("inactive_cnt"),
    )


def rewards_by_validator(mart: DataFrame) -> DataFrame:
    """Total reward per validator over rows with a validator and a non-NaN reward."""
    rows = mart.where(
        F.col("validator").isNotNull()
        & F.col("validator_staking_rewards").isNotNull()
        & ~F.isnan("validator_staking_rewards")
    )
    return rows.groupBy("validator").agg(
        F.sum("validator_staking_rewards").alias("total_rewards")
    )


def _with_position(top: DataFrame, order) -> DataFrame:
    # `top` holds at most k rows (a limit), so this window sorts k rows.
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_commission(mart: DataFrame, k: int = 10) -> DataFrame:
    """The k rows with the highest commission; ties by validator, era, ts."""
    order = [F.desc("validator_commission"), "validator", "era", "ts"]
    rows = commission_rows(mart).where(~F.isnan("validator_commission"))
    top = rows.orderBy(*order).limit(k)
    return _with_position(top, order).select("position", "validator", "validator_commission")


def bottom_commission(mart: DataFrame, k: int = 10) -> DataFrame:
    """The k rows with the lowest commission; ties by validator, era, ts."""
    order = [F.asc("validator_commission"), "validator", "era", "ts"]
    rows = commission_rows(mart).where(~F.isnan("validator_commission"))
    top = rows.orderBy(*order).limit(k)
    return _with_position(top, order).select("position", "validator", "validator_commission")


def append_other_row(top: DataFrame, whole: DataFrame, value_col: str,
                     label_col: str = "label", id_col: str = "validator") -> DataFrame:
    """Append one row labelled `Other` holding the sum of `whole` minus the sum of `top`.

    `top` must be a sub-multiset of `whole` on `whole`'s columns. The few top
    rows are broadcast to mark theirs in `whole`, and only sums per mark move.
    What remains is summed rather than subtracted, so it is exactly 0 when
    nothing remains and keeps full precision when the remainder is small.
    """
    columns = whole.columns
    chosen = top.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).select(
        F.struct(*columns).alias("mark"), "n"
    )
    marked = whole.join(F.broadcast(chosen), F.struct(*columns).eqNullSafe(F.col("mark")), "left")
    sums = marked.groupBy("mark", "n").agg(F.sum(value_col).alias("sum"), F.count(F.lit(1)).alias("rows"))
    # Copies of a top row that did not make it into the top remain as well.
    left = F.when(F.col("n").isNull(), F.col("sum")).otherwise((F.col("rows") - F.col("n")) * F.col(f"mark.{value_col}"))
    other = sums.agg(
        F.lit(None).cast("string").alias(id_col),
        F.lit("Other").alias(label_col),
        F.coalesce(F.sum(left), F.lit(0.0)).alias(value_col),
    )
    return top.select(id_col, label_col, value_col).unionByName(other)


def top_rewards_with_other(mart: DataFrame, k: int = 10) -> DataFrame:
    """The k validators with the largest total reward, labelled, plus an `Other` remainder row.

    The remainder is the sum of the totals outside the top k, found with an
    anti-join against the k chosen ids (a broadcast of at most k rows); it is
    exactly 0 when nothing remains.
    """
    totals = rewards_by_validator(mart)
    top = totals.orderBy(F.desc("total_rewards"), "validator").limit(k)
    # Validators are unique here, so the remainder is an anti-join against
    # the k chosen ids (a broadcast of at most k rows).
    rest = totals.join(F.broadcast(top.select("validator")), "validator", "left_anti")
    other = rest.agg(
        F.lit(None).cast("string").alias("validator"),
        F.lit("Other").alias("label"),
        F.coalesce(F.sum("total_rewards"), F.lit(0.0)).alias("total_rewards"),
    )
    labelled = top.select("validator", short_label("validator").alias("label"), "total_rewards")
    return labelled.unionByName(other)


def share_of_total(slices: DataFrame, value_col: str) -> DataFrame:
    """Add share_pct = 100 * value / sum of values over the slices (NULL when the sum is 0).

    Meant for the k + 1 rows of a top-k with remainder; the window spans them all.
    """
    total = F.sum(value_col).over(Window.partitionBy())
    return slices.withColumn(
        "share_pct", F.try_divide(F.lit(100.0) * F.col(value_col), F.when(total != 0, total))
    )


def reward_share_pct(mart: DataFrame, k: int = 10) -> DataFrame:
    """The top-k reward rows with `Other`, each with its percentage of all rewards."""
    return share_of_total(top_rewards_with_other(mart, k), "total_rewards")


def top_normalized_apr_with_other(mart: DataFrame, k: int = 10) -> DataFrame:
    """The k rows with the highest normalized yield, labelled, plus `Other` summing the rest.

    Of repeated rows, those beyond the k count as rest.
    """
    value = "validator_normalized_staking_apr"
    candidates = mart.where(F.col(value).isNotNull() & ~F.isnan(value)).select(
        "validator", "era", "ts", value
    )
    top = candidates.orderBy(F.desc(value), "validator", "era", "ts").limit(k)
    labelled = top.withColumn("label", short_label("validator"))
    return append_other_row(labelled, candidates, value)


def apr_pivot(mart: DataFrame, eras=None, value_col: str = "validator_staking_apr") -> DataFrame:
    """Gross yield matrix: one row per validator (NULL included), one column per era, gaps NULL.

    An era read twice has two snapshots; the validator's latest mart row counts. Two rows at that
    time fail the job. Pass `eras` to fix the columns (and keep the matrix narrow); otherwise they
    are the distinct eras present, found by one small job.
    """
    if eras is None:
        eras = sorted(r["era"] for r in mart.select("era").distinct().collect())
    snapshots = mart.groupBy("validator", "era", "ts").agg(
        F.count(F.lit(1)).alias("n"), F.first(value_col).alias("value")
    )
    last = F.max(F.struct("ts", "n", "value"))
    error = F.raise_error(F.lit("repeated validator and time in the yield matrix"))
    cells = snapshots.groupBy("validator", "era").agg(last.alias("last")).select(
        "validator", "era", F.when(F.col("last.n") > 1, error).otherwise(F.col("last.value")).alias("value")
    )
    pivot = cells.groupBy("validator").pivot("era", list(eras)).agg(F.first("value"))
    return pivot.select("validator", *[F.col(f"`{e}`").alias(str(e)) for e in eras])
