"""Ingest transforms: calendar columns, row key, change fingerprints and the coalescing upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelake.functions.keys import row_hash
from stakelake.functions.time import utc_date
from stakelake.schema import LAKE_COLUMNS, RAW_COLUMNS, RECORD_KEY, ROW_KEY_PARTS, lake_schema, raw_schema


def add_calendar_columns(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add `year`, `month` and `date`, all of the UTC calendar date of ts_col."""
    d = utc_date(ts_col)
    return df.withColumns(
        {"year": F.year(d), "month": F.month(d), "date": d}
    )


def add_row_hash(df: DataFrame, key_cols=ROW_KEY_PARTS, ts_col: str = "ts") -> DataFrame:
    """Add `unique_hash`: hex SHA-256 of the key columns joined by '|' (NULL parts skipped).

    A key part `ts` means the event time, whatever its column is called.
    """
    parts = [ts_col if c == "ts" else c for c in key_cols]
    return df.withColumn("unique_hash", row_hash(*parts, ts_col=ts_col))


def to_lake_rows(source: DataFrame, key_cols=ROW_KEY_PARTS, ts_col: str = "ts") -> DataFrame:
    """Distinct source rows with the four derived lake columns, in lake column order."""
    rows = source.select(*RAW_COLUMNS).distinct()
    return add_row_hash(add_calendar_columns(rows, ts_col), key_cols, ts_col).select(
        *LAKE_COLUMNS
    )


def keyed_lake_rows(source: DataFrame, key_cols=ROW_KEY_PARTS, ts_col: str = "ts",
                    in_time_order: bool = False) -> DataFrame:
    """Distinct source rows with the lake columns plus `key_variants`, grouped by row key.

    One grouping by `unique_hash` collects the set of distinct whole rows per
    key. Sets are built map-side first, so copies collapse before the shuffle;
    a key with more than one variant is a conflict. The output is partitioned
    by `unique_hash`, which is what the merge joins on.

    With `in_time_order` the rows are dealt to tasks by time instead, ready to
    be written to a lake without moving again. The key must then include the
    event time, and copies collapse only after the shuffle.
    """
    columns = raw_schema(ts_col).names
    keyed, group = add_row_hash(source.select(*columns), key_cols, ts_col), ["unique_hash"]
    if in_time_order:
        group = [ts_col, "unique_hash"]
        keyed = keyed.repartitionByRange(*group)
    grouped = keyed.groupBy(*group).agg(
        F.collect_set(F.struct(*columns)).alias("_rows")
    )
    rows = grouped.select(
        "unique_hash",
        F.size("_rows").alias("key_variants"),
        F.explode("_rows").alias("_r"),
    ).select("_r.*", "unique_hash", "key_variants")
    return add_calendar_columns(rows, ts_col).select(*lake_schema(ts_col).names, "key_variants")


def listed_keys(source: DataFrame, key_cols=ROW_KEY_PARTS, ts_col: str = "ts") -> DataFrame:
    """The row keys that more than one source row has, as hashes in `_key`, and what the other rows span.

    The others are summed up without a `_key`, in one row per `year` and `month`: their number `n`, and
    their `first` and `last` event time. So one reading tells both. Only hashes and times move.
    """
    keys = add_row_hash(source, key_cols, ts_col).select(F.xxhash64("unique_hash").alias("_key"), F.col(ts_col).alias("at"))
    counted = keys.groupBy("_key").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("at"))
    shared = F.when(F.col("n") > 1, F.col("_key")).alias("_key")
    return add_calendar_columns(counted, "at").groupBy(shared, "year", "month").agg(
        F.sum("n").alias("n"), F.min("at").alias("first"), F.max("at").alias("last")
    )


def shared_keys(source: DataFrame, key_cols=ROW_KEY_PARTS, ts_col: str = "ts",
                listed: DataFrame | None = None) -> DataFrame:
    """Hashes, as `_key`, of the row keys that more than one source row has.

    They are taken from the `listed_keys` of the source if these are at hand.
    """
    listed = listed_keys(source, key_cols, ts_col) if listed is None else listed
    return listed.where("_key IS NOT NULL").select("_key")


def _hashed_keys(source: DataFrame, key_cols, ts_col: str) -> DataFrame:
    columns = raw_schema(ts_col).names
    return add_row_hash(source.select(*columns), key_cols, ts_col).withColumn("_key", F.xxhash64("unique_hash"))


def rows_of_other_keys(source: DataFrame, shared: DataFrame, key_cols=ROW_KEY_PARTS,
                       ts_col: str = "ts") -> DataFrame:
    """The rows of `keyed_lake_rows` whose key is not `shared`. Each is the only one of its key and stays in place."""
    alone = _hashed_keys(source, key_cols, ts_col).join(F.broadcast(shared), "_key", "left_anti")
    return add_calendar_columns(alone, ts_col).select(*lake_schema(ts_col).names, F.lit(1).alias("key_variants"))


def rows_of_shared_keys(source: DataFrame, shared: DataFrame, key_cols=ROW_KEY_PARTS,
                        ts_col: str = "ts") -> DataFrame:
    """The rows of `keyed_lake_rows` whose key is `shared`. Only these move, to be grouped."""
    several = _hashed_keys(source, key_cols, ts_col).join(F.broadcast(shared), "_key", "left_semi")
    return keyed_lake_rows(several, key_cols, ts_col)


def keyed_rows_in_place(source: DataFrame, shared: DataFrame, key_cols=ROW_KEY_PARTS,
                        ts_col: str = "ts") -> DataFrame:
    """The rows of `keyed_lake_rows`, of which only those with `shared` keys move to be grouped.

    A row whose key no other row has needs no grouping and stays where it was read. `shared` is
    broadcast, so it must be small. It may hold further keys: all its rows are grouped.
    """
    alone = rows_of_other_keys(source, shared, key_cols, ts_col)
    return alone.unionByName(rows_of_shared_keys(source, shared, key_cols, ts_col))


def record_marks(source: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Event time and a short mark of each distinct source record, to count and compare windows by."""
    mark = F.unhex(F.md5(F.to_json(F.struct(*RECORD_KEY))))
    return source.select(ts_col, mark.alias("record")).distinct()


def row_keys(raw: DataFrame, key_cols=ROW_KEY_PARTS, ts_col: str = "ts") -> DataFrame:
    """Per source row (repeats kept): key parts, storage, calendar columns and unique_hash."""
    keyed = add_row_hash(add_calendar_columns(raw, ts_col), key_cols, ts_col)
    return keyed.select(
        "block_number", "block_hash", "ts", "address_pubkey", "storage",
        "year", "month", "date", "unique_hash",
    )


def window_fingerprint(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """One row: max_ts, min_ts, num_records (NULL, NULL, 0 when empty)."""
    return df.agg(
        F.max(ts_col).alias("max_ts"),
        F.min(ts_col).alias("min_ts"),
        F.count(F.lit(1)).alias("num_records"),
    )


def needs_refresh(incoming: DataFrame, existing: DataFrame | None, ts_col: str = "ts") -> DataFrame:
    """One row: both fingerprints and whether the window must be reloaded.

    True when there is no lake (`existing` is None or has no rows at all is
    decided by the caller passing None) or any of max ts, min ts and count
    differ, NULL counting as equal to NULL. The two sides are tagged and
    aggregated in one pass instead of cross-joining two one-row results.
    """
    src = incoming.select(F.col(ts_col).alias("t"), F.lit(True).alias("is_src"))
    both = src
    if existing is not None:
        both = src.unionByName(existing.select(F.col(ts_col).alias("t"), F.lit(False).alias("is_src")))
    s, o = F.col("is_src"), ~F.col("is_src")
    fp = both.agg(
        F.max(F.when(s, F.col("t"))).alias("source_max_ts"),
        F.min(F.when(s, F.col("t"))).alias("source_min_ts"),
        F.count_if(s).cast("long").alias("source_count"),
        F.max(F.when(o, F.col("t"))).alias("lake_max_ts"),
        F.min(F.when(o, F.col("t"))).alias("lake_min_ts"),
        F.count_if(o).cast("long").alias("lake_count"),
    )
    differ = (
        ~F.col("source_max_ts").eqNullSafe(F.col("lake_max_ts"))
        | ~F.col("source_min_ts").eqNullSafe(F.col("lake_min_ts"))
        | (F.col("source_count") != F.col("lake_count"))
    )
    return fp.withColumn("needs_refresh", F.lit(existing is None) | differ)


def upsert_coalesce(new: DataFrame, old: DataFrame, key: str = "unique_hash",
                    columns=LAKE_COLUMNS) -> DataFrame:
    """Full outer equi-join on key; per column the new value wins unless it is NULL.

    Keys only on one side keep their row, so a NULL never clears a value and
    rows missing from the new extract stay.
    """
    n = new.alias("n")
    o = old.alias("o")
    joined = n.join(o, F.col(f"n.{key}") == F.col(f"o.{key}"), "full")
    return joined.select(
        *[F.coalesce(F.col(f"n.{c}"), F.col(f"o.{c}")).alias(c) for c in columns]
    )


def revision_audit(new: DataFrame, old: DataFrame, key: str = "unique_hash",
                   columns=tuple(RAW_COLUMNS)) -> DataFrame:
    """For keys in both extracts: which columns a re-extract changes, and which it sends as NULL.

    `changed_columns` lists columns whose new value is set and differs from
    the old one (what a merge will overwrite); `cleared_columns` lists
    columns set before but NULL now, which the merge keeps. Both are sorted;
    rows with neither are left out. One equi-join on the row key.
    """
    n, o = new.alias("n"), old.alias("o")
    joined = n.join(o, F.col(f"n.{key}") == F.col(f"o.{key}"))
    changed = [
        F.when(F.col(f"n.{c}").isNotNull() & ~F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")), F.lit(c))
        for c in columns
    ]
    cleared = [
        F.when(F.col(f"n.{c}").isNull() & F.col(f"o.{c}").isNotNull(), F.lit(c)) for c in columns
    ]
    audit = joined.select(
        F.col(f"n.{key}").alias(key),
        F.col("n.storage").alias("storage"),
        F.col("n.address_ss58").alias("address_ss58"),
        F.col("n.era").alias("era"),
        F.col("n.ts").alias("ts"),
        F.array_sort(F.filter(F.array(*changed), lambda x: x.isNotNull())).alias("changed_columns"),
        F.array_sort(F.filter(F.array(*cleared), lambda x: x.isNotNull())).alias("cleared_columns"),
    )
    return audit.where((F.size("changed_columns") > 0) | (F.size("cleared_columns") > 0))
