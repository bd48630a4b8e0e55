"""JSON record values (`pv`): strict validity and the nomination target list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_json(df: DataFrame, text_col: str = "pv") -> Column:
    """True where a text is one JSON value and nothing else; NULL for a NULL text.

    The parser stops after the first value, so the text must also parse as an
    array's only element and as an object's only value, which nothing but a
    single value does. Repeated keys in an object are valid JSON.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(text_col)
    wrapped = [F.concat(F.lit("["), text, F.lit("]")), F.concat(F.lit('{"v":'), text, F.lit("}"))]
    both = F.try_parse_json(wrapped[0]).isNotNull() & F.try_parse_json(wrapped[1]).isNotNull()
    return F.when(text.isNotNull(), both)


def with_checked_json(df: DataFrame, text_col: str = "pv", out_col: str = "pv_json") -> DataFrame:
    """Add `out_col`, the same text; reading one that is not valid JSON fails the job."""
    text = F.col(text_col)
    error = F.raise_error(F.concat(F.lit("malformed JSON record value: "), F.substring(text, 1, 120)))
    return df.withColumn(out_col, F.when(~valid_json(df, text_col), error).otherwise(text))


def targets_array(text="pv_json") -> Column:
    """The array<string> under `targets`; NULL when absent or not an array.

    Strings give their content, other values their compact JSON text, keys in their own order.
    """
    return F.from_json(_col(text), "targets array<string>", {"allowSingleQuotes": "false"})["targets"]


def cut_at_null(arr="targets_all") -> Column:
    """The list up to (excluding) the first NULL after position 0; a NULL at position 0 does not cut."""
    a = _col(arr)
    stop = F.array_position(F.transform(a, lambda x, i: (i > 0) & x.isNull()), True)
    return F.when(stop > 0, F.slice(a, 1, stop - 1)).otherwise(a)
