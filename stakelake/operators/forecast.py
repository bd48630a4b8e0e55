"""Next-era forecast of each validator's after-commission yield.

Per validator the series is the mean effective yield per era. For every era
of the series a grouped-map Pandas UDF computes a few simple one-step
forecasts from the earlier values only (last value, mean of the last three,
exponentially weighted means). A validator's series has at most one value per
era, so each group is small. For a target era t, the method used is the one
with the lowest mean absolute error over all validators' one-step forecasts
of eras before t (pooled, so the choice is stable); ties go to the last
value. The choice therefore uses only information before t.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ship this module's functions to the Python workers by value, so executors
# need only pandas and numpy, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

METHODS = ("last", "mean3", "ewm50", "ewm30")
# Preference on equal error: simpler methods first.
METHOD_RANK = {m: i for i, m in enumerate(METHODS)}

CANDIDATE_SCHEMA = (
    "validator string, era bigint, actual double, is_next boolean, method string, prediction double"
)


def _ewm(values: np.ndarray, alpha: float) -> list[float]:
    """The exponentially weighted mean after each value."""
    levels = [float(values[0])]
    for v in values[1:]:
        levels.append(float(alpha * v + (1 - alpha) * levels[-1]))
    return levels


def _candidates(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("era")
    eras = pdf["era"].to_numpy()
    vals = pdf["value"].to_numpy(dtype=float)
    out = []
    v = pdf["validator"].iloc[0]
    ewm50, ewm30 = _ewm(vals, 0.5), _ewm(vals, 0.3)
    for k in range(1, len(vals) + 1):
        preds = {
            "last": float(vals[k - 1]),
            "mean3": float(vals[max(0, k - 3) : k].mean()),
            "ewm50": ewm50[k - 1],
            "ewm30": ewm30[k - 1],
        }
        if k < len(vals):
            era, actual, is_next = int(eras[k]), float(vals[k]), False
        else:
            era, actual, is_next = int(eras[-1]) + 1, np.nan, True
        for m, p in preds.items():
            out.append((v, era, actual, is_next, m, p))
    return pd.DataFrame(out, columns=["validator", "era", "actual", "is_next", "method", "prediction"])


def next_era_apr_forecast(metrics: DataFrame, backtest_eras: int = 5) -> DataFrame:
    """Forecasts for the last `backtest_eras` eras (from earlier eras only) and for the next era."""
    series = (
        metrics.groupBy("validator", "era")
        .agg(F.avg("validator_effective_staking_apr").alias("value"))
        .where(F.col("value").isNotNull() & F.col("validator").isNotNull())
    )
    latest = metrics.select(F.max("era")).scalar()
    cands = series.groupBy("validator").applyInPandas(_candidates, CANDIDATE_SCHEMA)
    # A validator's own next row is for the era after its last value; keep only real
    # backtest rows here and re-key next rows to the era after the network's latest.
    scored = cands.where(~F.col("is_next"))
    errors = scored.groupBy("method", "era").agg(
        F.sum(F.abs(F.col("prediction") - F.col("actual"))).alias("err"),
        F.count(F.lit(1)).alias("n"),
    )
    methods = errors.select("method").distinct()
    targets = errors.select("method", "era").unionByName(
        methods.select("method", (latest + 1).alias("era"))
    ).distinct()
    per = targets.join(errors, ["method", "era"], "left").fillna({"err": 0.0, "n": 0})
    w = Window.partitionBy("method").orderBy("era").rowsBetween(Window.unboundedPreceding, -1)
    scores = per.select(
        "method", "era",
        F.try_divide(F.sum("err").over(w), F.sum("n").over(w)).alias("mae"),
    )
    rank = F.create_map(*[x for m, i in METHOD_RANK.items() for x in (F.lit(m), F.lit(i))])
    chosen = (
        scores.withColumn("mae", F.coalesce("mae", F.lit(float("inf"))))
        .groupBy("era")
        .agg(F.min_by("method", F.struct("mae", rank[F.col("method")])).alias("method"))
    )
    backtest = scored.where(F.col("era") > latest - backtest_eras).select(
        "validator", "era", "method", "prediction"
    )
    upcoming = cands.where(F.col("is_next")).select(
        "validator", (latest + 1).alias("era"), "method", "prediction"
    )
    return (
        backtest.unionByName(upcoming)
        .join(F.broadcast(chosen), ["era", "method"])
        .select("validator", "era", F.col("prediction").alias("predicted_effective_apr"))
    )
