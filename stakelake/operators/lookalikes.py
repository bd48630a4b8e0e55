"""Who chooses alike: nominators with nearly equal lists, and validators often named together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelake.operators.nominations import target_sets
from stakelake.runtime import shared_root


def current_lists(raw: DataFrame) -> DataFrame:
    """Per nominator its latest list that isn't empty: nominator and targets (sorted, each once).

    Two different rows of a nominator at its latest time fail the job.
    """
    at_time = target_sets(raw).groupBy("nominator", "ts").agg(
        F.count(F.lit(1)).alias("n"), F.first(F.array_sort("target_set")).alias("targets")
    )
    latest = at_time.groupBy("nominator").agg(F.max(F.struct("ts", "n", "targets")).alias("last"))
    error = F.raise_error(F.concat(F.lit("two rows with one ts for "), F.col("nominator")))
    return latest.select(
        "nominator", F.when(F.col("last.n") > 1, error).otherwise(F.col("last.targets")).alias("targets")
    ).where(F.size("targets") > 0)


def nearly_equal_lists(lists: DataFrame) -> DataFrame:
    """Pairs of different lists that share at least four fifths of the targets that either holds.

    `lists` has list_group (an id per list) and targets. Each list is ordered with its rarest targets first.
    Two such lists must then share one of their first few targets, so only lists that meet there are compared:
    the result is exact, and popular targets bring no lists together.
    """
    each = lists.select("list_group", F.explode("targets").alias("target"))
    rarest_first = (
        each.join(each.groupBy("target").agg(F.count(F.lit(1)).alias("n")), "target")
        .groupBy("list_group")
        .agg(F.array_sort(F.collect_list(F.struct("n", "target"))).alias("ordered"))
        .select("list_group", F.col("ordered.target").alias("targets"), F.size("ordered").alias("size"))
    )
    # Of s targets, ceil(4s / 5) must be shared; lists of fewer than four can only be equal.
    first = F.slice("targets", F.lit(1), F.col("size") - F.ceil(F.col("size") * 4 / 5).cast("int") + 1)
    heads = rarest_first.where("size >= 4").withColumn("target", F.explode(first))
    a, b = heads.alias("a"), heads.alias("b")
    shared = F.size(F.array_intersect("a.targets", "b.targets"))
    return (
        a.join(b, F.col("a.target") == F.col("b.target"))
        .where("a.list_group < b.list_group AND 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)")
        .where(5 * shared >= 4 * (F.col("a.size") + F.col("b.size") - shared))
        .select(F.col("a.list_group").alias("a"), F.col("b.list_group").alias("b"))
        .distinct()
    )


def nominator_lookalikes(raw: DataFrame) -> DataFrame:
    """Nominators whose current list another nominator has too, or has nearly.

    Per such nominator: targets (how many), list_group (the smallest id among those with exactly its list),
    equal_lists and near_lists (other nominators with an equal and with a nearly equal list).
    """
    shared_root(raw.sparkSession)
    own = current_lists(raw).checkpoint()
    lists = own.groupBy("targets").agg(F.min("nominator").alias("list_group"), F.count(F.lit(1)).alias("owners"))
    pairs = nearly_equal_lists(lists)
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = (
        both.join(lists.select(F.col("list_group").alias("b"), "owners"), "b")
        .groupBy(F.col("a").alias("list_group"))
        .agg(F.sum("owners").alias("near_lists"))
    )
    return (
        own.join(lists, "targets")
        .join(near, "list_group", "left")
        .select(
            "nominator", F.size("targets").cast("long").alias("targets"), "list_group",
            (F.col("owners") - 1).alias("equal_lists"), F.coalesce("near_lists", F.lit(0)).alias("near_lists"),
        )
        .where("equal_lists > 0 OR near_lists > 0")
    )


def validator_groups_named_together(raw: DataFrame, one_in: int = 100, least: int = 3) -> DataFrame:
    """The largest groups of validators that at least one in `one_in` choices name together.

    A choice is a nominator with one of its lists, counted once however long it stands. Frequent groups are
    found by pattern growth; of these, groups that a larger frequent one contains are left out.
    """
    shared_root(raw.sparkSession)
    choices = (
        target_sets(raw).select("nominator", F.array_sort("target_set").alias("items")).where(F.size("items") > 0)
        .distinct().checkpoint()
    )
    n = choices.count()
    columns = [F.array_join("items", ",").alias("validators"), F.size("items").cast("long").alias("validator_cnt")]
    if not n:
        return choices.select(*columns, F.lit(0).cast("long").alias("choices"))
    # Half a choice below the smallest count that suffices, so that no rounding decides.
    support = (-(-n // one_in) - 0.5) / n
    found = FPGrowth(minSupport=support).fit(choices).freqItemsets
    groups = found.where(F.size("items") >= least).select(F.array_sort("items").alias("items"), "freq").checkpoint()
    within = groups.where(F.size("items") > least).select(
        F.explode(F.transform("items", lambda x: F.array_remove("items", x))).alias("items")
    )
    return groups.join(within, "items", "left_anti").select(*columns, F.col("freq").alias("choices"))
