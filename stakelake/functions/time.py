"""UTC calendar expressions that do not depend on the session time zone.

Dates, partitions and row keys are defined in UTC. Deriving them from epoch
microseconds keeps them correct whatever `spark.sql.session.timeZone` is, and
the arithmetic stays inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / MICROS_PER_DAY).cast("int"))


def utc_timestamp_text(ts) -> Column:
    """'YYYY-MM-DD hh:mm:ss' in UTC, with '.ffffff' (trailing zeros cut) only if non-zero."""
    micros = F.unix_micros(_col(ts))
    day = F.floor(micros / MICROS_PER_DAY)
    of_day = micros - day * MICROS_PER_DAY
    secs = F.floor(of_day / 1_000_000)
    frac = of_day - secs * 1_000_000

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    clock = F.concat_ws(
        ":", two(F.floor(secs / 3600)), two(F.floor(secs / 60) % 60), two(secs % 60)
    )
    fraction = F.when(
        frac != 0,
        F.concat(F.lit("."), F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", "")),
    ).otherwise(F.lit(""))
    date_text = F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd")
    return F.concat(date_text, F.lit(" "), clock, fraction)


def day_start(d: dt.date) -> dt.datetime:
    """Midnight UTC at the start of a date, as an aware datetime literal."""
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def window_instants(start: dt.date, end: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Half-open instant range [start 00:00 UTC, end + 1 day 00:00 UTC) of an inclusive date window.

    A range on the raw timestamp reaches the Parquet scan as pushed filters,
    where a function of the timestamp would not.
    """
    return day_start(start), day_start(end + dt.timedelta(days=1))
