"""Row keys and identifier text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stakelake.functions.time import utc_timestamp_text


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_hash(*parts, ts_col: str = "ts") -> Column:
    """Lowercase hex SHA-256 of the parts joined with '|', NULL parts left out.

    Timestamps enter as UTC text, longs as decimal text.
    """
    texts = []
    for p in parts:
        if isinstance(p, str) and p == ts_col:
            texts.append(utc_timestamp_text(p))
        else:
            texts.append(_col(p).cast("string"))
    return F.sha2(F.concat_ws("|", *texts), 256)


def strip_quotes(c) -> Column:
    """Remove every double-quote character from an identifier."""
    return F.regexp_replace(_col(c), '"', "")


def short_label(c, n: int = 5) -> Column:
    """First n characters of an id, for chart labels. Labels may collide; never group by them."""
    return F.substring(_col(c), 1, n)
