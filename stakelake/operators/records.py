"""Record kinds, exact-copy removal, duplicate counting and quarantine of bad rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelake.functions.json import valid_json
from stakelake.functions.keys import row_hash
from stakelake.schema import RAW_COLUMNS, RECORD_KEY, ROW_KEY_PARTS, NOMINATORS


def select_record_kind(raw: DataFrame, kind: str) -> DataFrame:
    """Rows of one record kind, by case-sensitive equality on `storage` (pushed to the scan)."""
    return raw.where(F.col("storage") == F.lit(kind))


def distinct_records(raw: DataFrame, columns, copies: bool = True) -> DataFrame:
    """Exact copies counted once, keeping only `columns`.

    The source key (pubkey, block hash, kind) identifies a record, so a
    distinct over the key plus the needed columns equals a distinct over whole
    rows while the shuffle carries only the pruned columns. Rows without
    `copies`, like those of a lake, need neither.
    """
    keep = list(dict.fromkeys(list(RECORD_KEY) + list(columns)))
    return raw.select(*keep).distinct() if copies else raw.select(*keep)


def dedupe_raw_records(raw: DataFrame) -> DataFrame:
    """One row per distinct source row (all 30 columns, NULL equal to NULL) with `copies`.

    A grouped count: map-side partial aggregation collapses copies before the
    shuffle, so a row repeated a million times moves once per map task.
    """
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).select(
        *RAW_COLUMNS, "copies"
    )


def quarantine_invalid_records(raw: DataFrame, key_parts=ROW_KEY_PARTS) -> DataFrame:
    """Rows that would break the lake or the models, repeats kept, with `reason`.

    'malformed_pv': a Nominators row whose non-NULL pv is not valid JSON.
    'key_conflict': another, different row has the same lake row key.

    Rows move once, by their key: equal rows have equal keys, so copies and
    variants are counted where the rows then are.
    """
    keyed = raw.select(*RAW_COLUMNS, row_hash(*key_parts).alias("_key")).repartition("_key")
    counted = keyed.groupBy("_key", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    variants = counted.withColumn(
        "_variants", F.count(F.lit(1)).over(Window.partitionBy("_key"))
    )
    malformed = (
        (F.col("storage") == F.lit(NOMINATORS))
        & ~valid_json(raw, "pv")
    )
    reason = (
        F.when(malformed, F.lit("malformed_pv"))
        .when(F.col("_variants") > 1, F.lit("key_conflict"))
    )
    flagged = variants.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return flagged.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int")))
    ).select(*RAW_COLUMNS, "reason")
