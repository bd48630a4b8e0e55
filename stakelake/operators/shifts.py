"""Lasting shifts in what a validator leaves its backers, told apart from the noise between eras."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shortest segment, and the price of a cut in noise variances times the logarithm of the length.
SEGMENT, PRICE = 5, 3


def cuts(values: np.ndarray) -> tuple[int, ...]:
    """Where the cheapest division of a series begins new segments.

    A division costs the squared distances from the segments' means plus a price per cut that follows the
    noise between neighbours. Of equally cheap ones the one with the fewest, then the earliest cuts holds.
    """
    n = len(values)
    if n < 2 * SEGMENT or np.ptp(values) == 0:
        return ()
    scaled = (values - values.mean()) / np.ptp(values)
    price = PRICE * np.log(n) * (np.diff(scaled) ** 2).sum() / (2 * (n - 1))
    sums, squares = (np.concatenate(([0], np.cumsum(x))) for x in (scaled, scaled**2))
    # Of the first `end` values: the lowest cost, and the cuts that reach it.
    cost, chosen = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = -price
    for end in range(SEGMENT, n + 1):
        begin = np.arange(end - SEGMENT + 1)
        spread = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = cost[begin] + spread + price
        cost[end] = total.min()
        equal = np.flatnonzero(total <= cost[end] + 1e-12)
        options = [(*chosen[b], int(b)) if b else () for b in equal]
        chosen[end] = min(options, key=lambda c: (len(c), c))
    return chosen[n]


def validator_yield_shifts(metrics: DataFrame) -> DataFrame:
    """One row per lasting shift: validator, shift_era (the first after it), yield_before and yield_after.

    The series is the validator's mean yield after commission per era; eras without one are skipped. A
    validator has one value per era, so a series stays small however large the network is.
    """
    value = "validator_effective_staking_apr"
    series = (
        metrics.where(F.col(value).isNotNull())
        .groupBy("validator", "era")
        .agg(F.avg(value).alias("y"))
        .groupBy("validator")
        .agg(F.array_sort(F.collect_list(F.struct("era", "y"))).alias("points"))
        .select("validator", F.col("points.era").alias("eras"), F.col("points.y").alias("ys"))
    )

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for validator, eras, ys in batch.itertuples(index=False):
                found = cuts(np.asarray(ys))
                means = [part.mean() for part in np.split(np.asarray(ys), found)]
                rows += [(validator, eras[c], means[k], means[k + 1]) for k, c in enumerate(found)]
            yield pd.DataFrame(rows, columns=["validator", "shift_era", "yield_before", "yield_after"])

    return series.mapInPandas(find, "validator string, shift_era long, yield_before double, yield_after double")
