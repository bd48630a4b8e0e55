"""When validators drop out of the active set, told from stretches of activity that grow row by row.

A stretch is an unbroken run of eras in which a validator was active. Stretches whose validator is NULL
hold the eras with any validator row at all, so that an era missing from the export is nobody's silence.
There is about one stretch per validator and silence, however many rows and eras have gone by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelake.operators.records import select_record_kind
from stakelake.schema import ERAS_STAKERS

STRETCHES = "validator string, first_era bigint, last_era bigint"
#: Eras without activity that make a silence.
SILENT_ERAS = 2


def active_eras(stakings: DataFrame) -> DataFrame:
    """Each era with validator rows, and each era in which a validator was active, as stretches of one era."""
    rows = select_record_kind(stakings, ERAS_STAKERS)
    active = F.when(F.col("validator_total").isNotNull(), F.col("address_ss58"))
    return (
        rows.select("era", F.explode(F.array(F.lit(None).cast("string"), active)).alias("validator"))
        .distinct()
        .select("validator", F.col("era").alias("first_era"), F.col("era").alias("last_era"))
    )


def join_stretches(stretches: DataFrame) -> DataFrame:
    """The fewest stretches that cover the same eras; the given ones may overlap, touch or repeat."""
    in_order = Window.partitionBy("validator").orderBy("first_era", "last_era")
    before = F.max("last_era").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first_era") <= before + 1, 0).otherwise(1)
    return (
        stretches.withColumn("_begins", begins)
        .withColumn("_stretch", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("validator", "_stretch")
        .agg(F.min("first_era").alias("first_era"), F.max("last_era").alias("last_era"))
        .drop("_stretch")
    )


def silences(stretches: DataFrame) -> DataFrame:
    """Per silence: the last active era before it, its length in eras, and the era of the return, if any.

    `stretches` come from `join_stretches`. Eras before a validator's first activity are no silence.
    """
    known = stretches.where(F.col("validator").isNull()).select(
        F.explode(F.sequence("first_era", "last_era")).alias("era")
    )
    # One row per era of the chain.
    places = known.select(
        "era", F.row_number().over(Window.orderBy("era")).alias("place"), F.count("era").over(Window.partitionBy()).alias("eras")
    )
    following = F.lead("first_era").over(Window.partitionBy("validator").orderBy("first_era"))
    left = stretches.where(F.col("validator").isNotNull()).select(
        "validator", F.col("last_era").alias("last_active_era"), following.alias("returned_era")
    )
    back = places.select(F.col("era").alias("returned_era"), F.col("place").alias("back"))
    return (
        left.join(F.broadcast(places.withColumnRenamed("era", "last_active_era")), "last_active_era")
        .join(F.broadcast(back), "returned_era", "left")
        .withColumn("silent_eras", F.coalesce("back", F.col("eras") + 1) - F.col("place") - 1)
        .where(F.col("silent_eras") >= SILENT_ERAS)
        .select("validator", "last_active_era", "silent_eras", "returned_era")
    )


def silence_notices(before: DataFrame, after: DataFrame) -> DataFrame:
    """What to tell backers when the silences change from `before` to `after`.

    `silent` announces a silence, `returned` its end, and `withdrawn` takes back one that later rows
    disproved. A silence that merely lasts longer is not announced again.
    """
    key = ["validator", "last_active_era"]
    old = before.select(*key, F.col("returned_era").alias("_returned"), F.lit(True).alias("_old"))
    new = after.withColumn("_new", F.lit(True))
    notice = (
        F.when(F.col("_old").isNull(), "silent")
        .when(F.col("_new").isNull(), "withdrawn")
        .when(~F.col("returned_era").eqNullSafe(F.col("_returned")), "returned")
    )
    return (
        new.join(old, key, "full")
        .withColumn("notice", notice)
        .where(F.col("notice").isNotNull())
        .select("notice", *key, "silent_eras", "returned_era")
    )
