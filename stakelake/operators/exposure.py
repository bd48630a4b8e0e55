"""Validator exposure records: one row per backer and the stake it contributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelake.functions.json import with_checked_json
from stakelake.operators.records import distinct_records, select_record_kind
from stakelake.schema import ERAS_STAKERS


def _whole_number(record: str, path: str) -> Column:
    """A whole number in a JSON record, as a number or as text; NULL when absent or another value."""
    text = F.try_variant_get(record, path, "string")
    return F.when(text.rlike(r"^\s*-?[0-9]+\s*$"), F.trim(text).try_cast("bigint"))


def backers(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of `others` in each exposure record `pv`.

    Columns: those to keep, the element's `position`, `who` (its text as is), `value` and the record's
    `total`. A non-NULL pv that is not valid JSON fails the job.
    """
    parsed = with_checked_json(rows).select(*keep, F.try_parse_json("pv_json").alias("record"))
    each = parsed.select(
        *keep,
        _whole_number("record", "$.total").alias("total"),
        F.posexplode(F.try_variant_get("record", "$.others", "array<variant>")).alias("position", "e"),
    )
    return each.select(
        *keep,
        F.col("position").cast("int"),
        F.try_variant_get("e", "$.who", "string").alias("who"),
        _whole_number("e", "$.value").alias("value"),
        "total",
    )


def exposure_backer_stakes(raw: DataFrame) -> DataFrame:
    """The backers of each distinct ErasStakers row: (validator, era, ts, position, who, value)."""
    rows = distinct_records(select_record_kind(raw, ERAS_STAKERS), ["address_ss58", "era", "ts", "pv"])
    return backers(rows.withColumnRenamed("address_ss58", "validator"), ["validator", "era", "ts"]).drop("total")
