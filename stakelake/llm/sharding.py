"""A uniform random shuffle of rows into shards whose sizes differ by one row at most.

How many rows each source partition sends to each shard is drawn first, as the communication
matrix of a uniformly random permutation: one multivariate hypergeometric draw per partition from
the places still free. Each partition then deals its own rows in random order by its counts, and
each shard puts what it gets in random order again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelake.llm.common import saved

#: Rows that one task puts in their final order, about.
ORDERED_AT_ONCE = 250_000
#: Partition n draws from the n-th seed after the one given, so a second draw must begin far behind them.
OTHER_SEEDS = 1 << 40
#: Standard deviations of a hypergeometric count beyond which no double tells its odds from 0.
_REACH = 40


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of `draws` items taken from good and bad ones, without return, are good.

    Works by inversion at any population size, in time that grows with the standard deviation.
    """
    low, high = max(0, draws - bad), min(good, draws)
    total = good + bad
    if low == high:
        return low
    share = good / total
    mean = draws * share
    spread = _REACH * (1 + (mean * (1 - share) * (total - draws) / max(1, total - 1)) ** 0.5)
    k = np.arange(max(low, int(mean - spread)), min(high, int(mean + spread) + 1), dtype=float)
    ratio = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    weight = np.concatenate(([0.0], np.cumsum(ratio)))[: len(k) + 1]
    odds = np.exp(weight - weight.max())
    return int(k[0]) + int(np.searchsorted(np.cumsum(odds), rng.random() * odds.sum(), "right"))


def communication_matrix(sizes: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard; shard totals differ by one at most."""
    rng, total = np.random.default_rng(seed), sum(sizes)
    free = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for size in sizes:
        row, left, others = [], size, sum(free)
        for s in range(shards):
            others -= free[s]
            row.append(hypergeometric(rng, free[s], others, left))
            left -= row[-1]
        free = [f - n for f, n in zip(free, row, strict=True)]
        matrix.append(row)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """All rows and columns, with `shard` (from 0) and `slot` (its place there, gapless from 0).

    Every assignment of rows to places is equally likely, whatever the rows hold, so nulls and
    repeated rows need no special care. Existing columns named shard or slot are replaced. The
    random keys are written down once with the rows, so work that is repeated gives the same result.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    low_bits = F.lit((1 << 33) - 1)
    # The rows travel as one column, so their own columns can have any names.
    dealt = saved(
        rows.drop("shard", "slot")
        .select(F.struct("*").alias("row"))
        .withColumn("key", F.rand(seed))
        .sortWithinPartitions("key")
        .withColumn("part", F.spark_partition_id())
        .withColumn("rank", F.monotonically_increasing_id().bitwiseAND(low_bits))
        .withColumn("key", F.rand(seed + OTHER_SEEDS)),
        "dealt",
    )
    # One number per source partition comes to the driver, and one short row for each goes back.
    sizes = dealt.groupBy("part").count().orderBy("part").collect()
    total = sum(r["count"] for r in sizes)
    ends = [
        (r["part"], [int(e) for e in np.cumsum(row)])
        for r, row in zip(sizes, communication_matrix([r["count"] for r in sizes], shards, seed), strict=True)
    ]
    matrix = rows.sparkSession.createDataFrame(ends, "part int, ends array<long>")
    stretches = max(1, -(-total // (shards * ORDERED_AT_ONCE)))
    placed = dealt.join(F.broadcast(matrix), "part").withColumns(
        {
            "shard": F.size(F.filter("ends", lambda end: end <= F.col("rank"))),
            "stretch": F.floor(F.col("key") * stretches).cast("int"),
        }
    )
    before = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "stretch").count().select(
        "shard", "stretch", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    order = Window.partitionBy("shard", "stretch").orderBy("key", "part", "rank")
    return (
        placed.withColumn("n", F.row_number().over(order))
        .join(F.broadcast(starts), ["shard", "stretch"])
        .select("row.*", "shard", (F.col("start") + F.col("n") - 1).alias("slot"))
    )
