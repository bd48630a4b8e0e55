"""Nomination graph: edges from nominators' JSON target lists and their aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelake.functions.json import cut_at_null, targets_array, with_checked_json
from stakelake.functions.keys import strip_quotes
from stakelake.functions.time import utc_date
from stakelake.operators.history import in_order
from stakelake.operators.records import distinct_records, select_record_kind
from stakelake.schema import NOMINATORS, ERAS_STAKERS

EDGE_COLUMNS = ["nominator", "era", "ts", "date", "target"]


def nominator_rows(raw: DataFrame, keep=(), copies: bool = True) -> DataFrame:
    """Distinct Nominators rows with the parsed, cut target list in `targets_list`."""
    rows = distinct_records(
        select_record_kind(raw, NOMINATORS), ["address_ss58", "era", "ts", "pv", *keep], copies
    )
    parsed = with_checked_json(rows).select(
        F.col("address_ss58").alias("nominator"),
        "era",
        "ts",
        targets_array("pv_json").alias("targets_all"),
        *keep,
    )
    return parsed.select(
        "nominator",
        "era",
        "ts",
        F.transform(cut_at_null("targets_all"), strip_quotes).alias("targets_list"),
        *keep,
    )


def nomination_edges(raw: DataFrame, with_position: bool = False, keep=(), copies: bool = True) -> DataFrame:
    """One edge per emitted list position of each distinct Nominators row.

    An empty, missing or NULL list gives a single edge with a NULL target, so
    every nominator row is represented. Repeated targets give repeated edges.
    Fails on a non-NULL pv that is not valid JSON. Rows without `copies` are not compared.
    """
    rows = nominator_rows(raw, keep, copies)
    exploded = rows.select(
        "nominator", "era", "ts", *keep,
        F.posexplode_outer("targets_list").alias("position", "target"),
    )
    cols = ["nominator", "era", "ts", utc_date("ts").alias("date"), "target", *keep]
    if with_position:
        cols.append(F.coalesce("position", F.lit(0)).alias("position"))
    return exploded.select(*cols)


def validator_nominations(edges: DataFrame) -> DataFrame:
    """Per (target, era, ts), NULL target included: sorted comma-joined nominators and edge count.

    Each task first collects the names it has per validator, so a name moves
    once and without its validator's. The count is a separate aggregate, so
    queries that need only the count prune the lists.
    """
    out = edges.groupBy(F.col("target").alias("validator"), "era", "ts").agg(
        F.count(F.lit(1)).alias("nominatorcnt"),
        F.array_join(F.array_sort(F.collect_list("nominator")), ",").alias("nominators"),
    )
    return out.select(
        "validator",
        "era",
        "ts",
        utc_date("ts").alias("date"),
        F.when(F.col("nominators") != "", F.col("nominators")).alias("nominators"),
        F.col("nominatorcnt").cast("long").alias("nominatorcnt"),
    )


def nomination_counts(edges: DataFrame) -> DataFrame:
    """Per (validator, era, ts), NULL validator included: number of edges."""
    return edges.groupBy(F.col("target").alias("validator"), "era", "ts").agg(
        F.count(F.lit(1)).alias("nominatorcnt")
    )


def nominator_target_counts(raw: DataFrame) -> DataFrame:
    """Per (era, ts, n_targets): how many nominator rows name that many non-NULL targets."""
    rows = nominator_rows(raw)
    n = F.coalesce(F.size(F.filter("targets_list", lambda x: x.isNotNull())), F.lit(0))
    n = F.when(F.col("targets_list").isNull(), F.lit(0)).otherwise(n)
    return (
        rows.groupBy("era", "ts", n.cast("long").alias("n_targets"))
        .agg(F.count(F.lit(1)).alias("nominator_rows"))
    )


def target_sets(raw: DataFrame) -> DataFrame:
    """Per distinct nominator row: nominator, era, ts and its different targets, none NULL."""
    rows = nominator_rows(raw)
    s = F.array_distinct(F.filter(F.coalesce("targets_list", F.array().cast("array<string>")),
                                  lambda x: x.isNotNull()))
    return rows.select("nominator", "era", "ts", s.alias("target_set"))


def nominator_target_churn(raw: DataFrame) -> DataFrame:
    """Targets added, dropped and kept between a nominator's consecutive snapshots."""
    sets = target_sets(raw)
    w = Window.partitionBy("nominator").orderBy("ts")
    prev = sets.select(
        "*", in_order(F.lag("ts").over(w), w, "nominator").alias("prev_ts"), F.lag("target_set").over(w).alias("prev_set")
    ).where(F.col("prev_ts").isNotNull())
    return prev.select(
        "nominator",
        "era",
        "ts",
        "prev_ts",
        F.size(F.array_except("target_set", "prev_set")).cast("long").alias("added_cnt"),
        F.size(F.array_except("prev_set", "target_set")).cast("long").alias("removed_cnt"),
        F.size(F.array_intersect("target_set", "prev_set")).cast("long").alias("kept_cnt"),
    )


def co_nominated_pairs(raw: DataFrame, k: int = 100) -> DataFrame:
    """The k validator pairs named together in the most nomination rows.

    Nominators rarely change their lists, so rows are first counted per
    distinct target set (partially aggregated before any shuffle); pairs are
    then formed once per distinct set, weighted by its row count. A set's
    pairs come only from its own members, whose number is bounded by the
    chain's per-nominator maximum. The weighted pair counts are summed with a
    partially aggregated groupBy and ranked by a distributed top-k.
    """
    sets = (
        target_sets(raw)
        .select(F.array_sort("target_set").alias("s"))
        .where(F.size("s") > 1)
        .groupBy("s")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    pairs = sets.select(
        "rows",
        F.explode(
            F.flatten(
                F.transform(
                    "s",
                    lambda x, i: F.transform(
                        F.slice("s", i + 2, F.greatest(F.size("s") - i - 1, F.lit(0))),
                        lambda y: F.struct(x.alias("validator_a"), y.alias("validator_b")),
                    ),
                )
            )
        ).alias("p"),
    ).select("p.validator_a", "p.validator_b", "rows")
    counts = pairs.groupBy("validator_a", "validator_b").agg(
        F.sum("rows").cast("long").alias("shared_rows")
    )
    return counts.orderBy(F.desc("shared_rows"), "validator_a", "validator_b").limit(k)


def distinct_backers_per_validator(edges: DataFrame) -> DataFrame:
    """Per non-NULL target: distinct nominators, edges and snapshots over the whole period.

    Both distinct counts go in one aggregation: Spark expands each edge once
    per distinct key, dedupes on (target, key) in a partially aggregated
    shuffle, then counts per target. The edges are derived from the source
    once, and a hot validator's distinct work is spread over the first
    shuffle.
    """
    named = edges.where(F.col("target").isNotNull())
    return named.groupBy(F.col("target").alias("validator")).agg(
        F.countDistinct("nominator").alias("distinct_nominators"),
        F.count(F.lit(1)).alias("edges"),
        F.countDistinct("era", "ts").alias("snapshots"),
    )


def orphan_nomination_targets(raw: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges naming an account with no ErasStakers row in that snapshot, per (target, era, ts)."""
    stakers = (
        select_record_kind(raw, ERAS_STAKERS)
        .select(F.col("address_ss58").alias("target"), "era", "ts")
        .distinct()
    )
    orphans = edges.where(F.col("target").isNotNull()).join(
        stakers, ["target", "era", "ts"], "left_anti"
    )
    return orphans.groupBy("target", "era", "ts").agg(
        F.count(F.lit(1)).alias("edge_cnt"),
        F.countDistinct("nominator").alias("nominator_cnt"),
    )


def unnominated_validators(raw: DataFrame, edges: DataFrame) -> DataFrame:
    """ErasStakers rows that no edge reaches in their snapshot (the mart leaves them out)."""
    stakers = distinct_records(
        select_record_kind(raw, ERAS_STAKERS), ["address_ss58", "era", "ts", "validator_total"]
    )
    reached = (
        edges.where(F.col("target").isNotNull())
        .select(F.col("target").alias("address_ss58"), "era", "ts")
        .distinct()
    )
    return stakers.join(reached, ["address_ss58", "era", "ts"], "left_anti").select(
        F.col("address_ss58").alias("validator"),
        "era",
        "ts",
        F.col("validator_total").isNotNull().alias("validator_is_active"),
        "validator_total",
    )


def nominator_yield_estimate(edges: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per nominator row: mean effective yield of the validators it names in that snapshot.

    Repeated targets weigh repeatedly. The join is on (target, era, ts); a
    validator named by many nominators is a skewed join key, which adaptive
    execution splits.
    """
    yields = metrics.select(
        F.col("validator").alias("target"), "era", "ts", "validator_effective_staking_apr"
    )
    matched = edges.join(yields, ["target", "era", "ts"], "left")
    value = "validator_effective_staking_apr"
    return matched.groupBy("nominator", "era", "ts").agg(
        F.count(value).alias("edges_with_yield"), F.avg(value).alias("mean_effective_apr")
    )
