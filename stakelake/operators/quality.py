"""Per-snapshot data quality of the source: repeats, kinds, inactive and unpaid rows, empty lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelake.functions.json import cut_at_null, targets_array, with_checked_json
from stakelake.schema import ERAS_STAKERS, NOMINATORS, RECORD_KEY


def snapshot_quality_report(raw: DataFrame) -> DataFrame:
    """One row per (era, ts): all rows, exact repeats, and counts over distinct rows.

    Distinct rows are found by one grouped count over the record key plus the
    columns the counts need; a second, tiny aggregation rolls them up per
    snapshot, so the raw table is scanned and shuffled once.
    """
    is_nom = F.col("storage") == F.lit(NOMINATORS)
    # Only nominator lists are needed; exposure values (tens of kilobytes) stay
    # out of the shuffle. The record key still tells distinct rows apart.
    cols = list(RECORD_KEY) + ["era", "ts", "validator_total", "validator_staking_rewards"]
    distinct = raw.groupBy(*cols, F.when(is_nom, F.col("pv")).alias("_pv")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    nom_json = with_checked_json(distinct, "_pv")
    first = F.try_element_at(cut_at_null(targets_array("pv_json")), F.lit(1))
    no_target = is_nom & first.isNull()
    stakers = F.col("storage") == F.lit(ERAS_STAKERS)
    return nom_json.groupBy("era", "ts").agg(
        F.sum("copies").cast("long").alias("row_cnt"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.count_if(stakers).cast("long").alias("stakers_rows"),
        F.count_if(stakers & F.col("validator_total").isNull()).cast("long").alias("inactive_rows"),
        F.count_if(
            stakers & F.col("validator_total").isNotNull() & F.col("validator_staking_rewards").isNull()
        ).cast("long").alias("unpaid_rows"),
        F.count_if(is_nom).cast("long").alias("nominator_rows"),
        F.count_if(no_target).cast("long").alias("no_target_rows"),
    )
