"""The streaming jobs. Each returns the started query; call `awaitTermination()` or stop it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T
from pyspark.sql.types import StructField, StructType

from stakelake.functions.keys import row_hash
from stakelake.operators.ingest import add_calendar_columns, keyed_lake_rows
from stakelake.operators.nominations import nomination_edges
from stakelake.operators.silences import STRETCHES, active_eras, join_stretches, silence_notices, silences
from stakelake.operators.validators import era_reward_summary
from stakelake.schema import (
    ERAS_STAKERS,
    LAKE_COLUMNS,
    NOMINATORS,
    RAW_COLUMNS,
    RAW_SCHEMA,
    RECORD_KEY,
)
from stakelake.runtime import parquet_micros
from stakelake.sources.lake import in_time_order, lake_has_data, lake_scan_months, publish_months
from stakelake.sources.tables import conform_to_raw
from stakelake.sources.versions import current_folder, make_current, version_log, write_version

SNAPSHOT = ["era", "ts"]


def read_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Snapshot rows of a folder (or a single file) of Parquet files as a stream, oldest file first."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet"):
        # A single file is read through a one-element glob.
        head, tail = path.rsplit("/", 1)
        path = f"{head}/{{{tail}}}"
    return conform_to_raw(reader.parquet(path))


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _months_of(df: DataFrame) -> list[tuple[int, int]]:
    # The distinct months of one micro-batch: a handful of tiny rows.
    return [(r["year"], r["month"]) for r in df.select("year", "month").distinct().collect()]


def _dates_of(df: DataFrame) -> list:
    # The distinct UTC dates of one micro-batch, to narrow the stored rows read.
    return [r["date"] for r in df.select("date").distinct().collect()]


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    if not lake_has_data(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _months_of_table(spark, path, schema, months) -> DataFrame:
    df = _stored(spark, path, schema)
    codes = sorted({y * 100 + m for y, m in months})
    return df.where((F.col("year") * 100 + F.col("month")).isin(codes)) if codes else df.where(F.lit(False))


# Landing rows in the lake ----------------------------------------------------

def land_batch(spark: SparkSession, batch: DataFrame, lake: str) -> None:
    """Append a batch's rows that the lake does not hold yet; fail on a key held by a different row."""
    rows = keyed_lake_rows(batch).persist()
    try:
        conflict = rows.where(F.col("key_variants") > 1).select("unique_hash").limit(1).collect()
        if conflict:
            raise RuntimeError(f"two different rows share unique_hash {conflict[0]['unique_hash']}")
        months = _months_of(rows)
        if not months:
            return
        # Only stored rows of the batch's dates can share a key with it (the key
        # includes ts); the date predicate skips row groups of the time-sorted files.
        existing = lake_scan_months(spark, lake, months).where(F.col("date").isin(_dates_of(rows)))
        # Keys already stored with an identical row are repeats; with another row, a conflict.
        same = [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in RAW_COLUMNS]
        differs = (
            rows.alias("n").join(existing.alias("o"), "unique_hash")
            .where(~F.least(*same))
            .select("unique_hash").limit(1).collect()
        )
        if differs:
            raise RuntimeError(f"a stored row with unique_hash {differs[0]['unique_hash']} differs")
        new = rows.join(existing.select("unique_hash"), "unique_hash", "left_anti")
        # A batch writes with its own session's settings.
        with parquet_micros(batch.sparkSession):
            in_time_order(new.select(*LAKE_COLUMNS)).write.mode(
                "append"
            ).partitionBy("year", "month").parquet(lake)
    finally:
        rows.unpersist()


def stream_stakings_to_lake(spark: SparkSession, source: str, lake: str, checkpoint: str,
                            files_per_batch: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Continuously land snapshot rows in the month-partitioned lake, exactly once per row key."""
    return _start(
        read_stream(spark, source, files_per_batch),
        lambda df, _: land_batch(spark, df, lake),
        checkpoint,
        available_now,
    )


# Views kept current ----------------------------------------------------------

def _record_hash():
    return row_hash(*RECORD_KEY)


def _append_new_records(spark, rows: DataFrame, store: str, schema) -> list[tuple[int, int]]:
    """Append rows whose record key the store does not hold yet; return the batch's months."""
    months = _months_of(rows)
    if not months:
        return months
    seen = _months_of_table(spark, store, schema, months).select("record_key").distinct()
    with parquet_micros(rows.sparkSession):
        rows.join(seen, "record_key", "left_anti").write.mode("append").partitionBy(
            "year", "month"
        ).parquet(store)
    return months


def _replace_snapshots(spark, table: str, schema, fresh: DataFrame, snapshots: DataFrame,
                       months) -> None:
    """Swap the rows of `snapshots` in the month-partitioned `table` for `fresh`."""
    old = _months_of_table(spark, table, schema, months)
    kept = old.join(F.broadcast(snapshots), SNAPSHOT, "left_anti")
    publish_months(spark, kept.unionByName(fresh.select(*schema.fieldNames())), table)


def _staker_batch(batch: DataFrame) -> DataFrame:
    rows = batch.where(F.col("storage") == ERAS_STAKERS).select(
        *RECORD_KEY, "address_ss58", "era", "ts", "validator_total", "validator_staking_rewards"
    ).distinct()
    return add_calendar_columns(rows.withColumn("record_key", _record_hash())).drop("date")


def era_rewards_batch(spark: SparkSession, batch: DataFrame, work: str) -> None:
    """Store the batch's new staker rows, then recompute the summaries of the batch's snapshots."""
    store, table = f"{work}/stakers", f"{work}/era_rewards"
    rows = _staker_batch(batch).persist()
    try:
        months = _append_new_records(spark, rows, store, STAKER_STORE_SCHEMA)
        if not months:
            return
        snaps = rows.select(*SNAPSHOT).distinct()
        stored = _months_of_table(spark, store, STAKER_STORE_SCHEMA, months).join(
            F.broadcast(snaps), SNAPSHOT, "left_semi"
        )
        fresh = add_calendar_columns(era_reward_summary(stored)).drop("date")
        _replace_snapshots(spark, table, ERA_REWARDS_SCHEMA, fresh, snaps, months)
    finally:
        rows.unpersist()


def stream_era_rewards(spark: SparkSession, source: str, work: str, checkpoint: str,
                       files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the per-snapshot reward summary current; late rows update their snapshot."""
    return _start(
        read_stream(spark, source, files_per_batch),
        lambda df, _: era_rewards_batch(spark, df, work),
        checkpoint,
        available_now,
    )


def _edge_batch(batch: DataFrame) -> DataFrame:
    rows = batch.where(F.col("storage") == NOMINATORS).select(
        *RECORD_KEY, "address_ss58", "era", "ts", "pv"
    ).distinct()
    keyed = rows.withColumn("record_key", _record_hash())
    return keyed


def edges_batch(spark: SparkSession, batch: DataFrame, work: str) -> list[tuple[int, int]]:
    """Append the edges of the batch's nominator rows not seen before; return the batch's months."""
    store = f"{work}/edges"
    rows = add_calendar_columns(_edge_batch(batch)).persist()
    try:
        months = _months_of(rows)
        if not months:
            return months
        seen = _months_of_table(spark, store, EDGE_STORE_SCHEMA, months).select("record_key").distinct()
        new = rows.join(seen, "record_key", "left_anti")
        edges = nomination_edges(
            new.select(*RECORD_KEY, "address_ss58", "era", "ts", "pv", "record_key"),
            keep=["record_key"],
        )
        with parquet_micros(batch.sparkSession):
            add_calendar_columns(edges.drop("date")).select(
                *EDGE_STORE_SCHEMA.fieldNames()
            ).write.mode("append").partitionBy("year", "month").parquet(store)
        return months
    finally:
        rows.unpersist()


def stream_nomination_edges(spark: SparkSession, source: str, work: str, checkpoint: str,
                            files_per_batch: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Append nomination edges as nominator rows arrive; a malformed pv stops the stream."""
    return _start(
        read_stream(spark, source, files_per_batch),
        lambda df, _: edges_batch(spark, df, work),
        checkpoint,
        available_now,
    )


def validator_nominations_batch(spark: SparkSession, batch: DataFrame, work: str) -> None:
    """Append the batch's new edges, then recount the batch's snapshots from the stored edges."""
    months = edges_batch(spark, batch, work)
    if not months:
        return
    snaps = batch.where(F.col("storage") == NOMINATORS).select(*SNAPSHOT).distinct()
    edges = _months_of_table(spark, f"{work}/edges", EDGE_STORE_SCHEMA, months).join(
        F.broadcast(snaps), SNAPSHOT, "left_semi"
    )
    fresh = add_calendar_columns(
        edges.groupBy(F.col("target").alias("validator"), *SNAPSHOT).agg(
            F.count(F.lit(1)).alias("nominatorcnt")
        )
    ).drop("date")
    _replace_snapshots(spark, f"{work}/nomination_counts", COUNT_SCHEMA, fresh, snaps, months)


def stream_validator_nominations(spark: SparkSession, source: str, work: str, checkpoint: str,
                                 files_per_batch: int | None = None,
                                 available_now: bool = True) -> StreamingQuery:
    """Keep each (validator, era, ts) nomination count current as nominator rows arrive."""
    return _start(
        read_stream(spark, source, files_per_batch),
        lambda df, _: validator_nominations_batch(spark, df, work),
        checkpoint,
        available_now,
    )


def _stretches(spark: SparkSession, work: str) -> DataFrame:
    folder = current_folder(spark, f"{work}/stretches")
    return spark.read.schema(STRETCHES).parquet(folder) if folder else spark.createDataFrame([], STRETCHES)


def silent_validators_batch(batch: DataFrame, work: str) -> None:
    """Add the batch's eras to the stored activity, and note what that changes in the silences.

    The activity and the notices count from the same moment on. A batch that comes again adds no era
    and so gives no notice.
    """
    spark = batch.sparkSession
    eras = active_eras(batch).persist()
    try:
        if eras.isEmpty():
            return
        before = _stretches(spark, work)
        folder = write_version(spark, join_stretches(before.unionByName(eras)), f"{work}/stretches")
    finally:
        eras.unpersist()
    after = spark.read.schema(STRETCHES).parquet(folder)
    notices = write_version(spark, silence_notices(silences(before), silences(after)), f"{work}/notices")
    make_current(spark, f"{work}/stretches", folder, notices=notices)


def stream_silent_validator_alerts(spark: SparkSession, source: str, work: str, checkpoint: str,
                                   files_per_batch: int | None = None,
                                   available_now: bool = True) -> StreamingQuery:
    """Tell backers when a validator drops out of the active set for two eras or more, and when it returns."""
    return _start(
        read_stream(spark, source, files_per_batch),
        lambda df, _: silent_validators_batch(df, work),
        checkpoint,
        available_now,
    )


def read_silences(spark: SparkSession, work: str) -> DataFrame:
    """The silences that hold after all rows an alert stream has read."""
    return silences(_stretches(spark, work))


def read_silence_notices(spark: SparkSession, work: str) -> DataFrame:
    """Every notice an alert stream has given; `version` tells their order."""
    given = [(v["version"], v["notices"]) for v in version_log(spark, f"{work}/stretches")]
    if not given:
        return spark.createDataFrame([], f"{NOTICES}, version int")
    order = F.create_map(*[F.lit(x) for version, folder in given for x in (folder.rsplit("/", 1)[1], version)])
    folder_name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    return spark.read.schema(NOTICES).parquet(*[f for _, f in given]).select("*", order[folder_name].alias("version"))


def read_edges(spark: SparkSession, work: str) -> DataFrame:
    """The edges a nomination-edge stream has stored."""
    return _stored(spark, f"{work}/edges", EDGE_STORE_SCHEMA).select(
        "nominator", "era", "ts", "date", "target"
    )


def read_era_rewards(spark: SparkSession, work: str) -> DataFrame:
    """The current per-snapshot reward summary of a reward stream."""
    return _stored(spark, f"{work}/era_rewards", ERA_REWARDS_SCHEMA).select(
        "era", "ts", "avg_validator_staking_rewards", "total_era_rewards", "active_validator_cnt"
    )


def read_nomination_counts(spark: SparkSession, work: str) -> DataFrame:
    """The current per-snapshot nomination counts of a nomination stream."""
    return _stored(spark, f"{work}/nomination_counts", COUNT_SCHEMA).select(
        "validator", "era", "ts", "nominatorcnt"
    )


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


NOTICES = "notice string, validator string, last_active_era bigint, silent_eras bigint, returned_era bigint"
STAKER_STORE_SCHEMA = _schema(
    ("address_pubkey", T.StringType()), ("block_hash", T.StringType()), ("storage", T.StringType()),
    ("address_ss58", T.StringType()), ("era", T.LongType()), ("ts", T.TimestampType()),
    ("validator_total", T.DoubleType()), ("validator_staking_rewards", T.DoubleType()),
    ("record_key", T.StringType()), ("year", T.IntegerType()), ("month", T.IntegerType()),
)
ERA_REWARDS_SCHEMA = _schema(
    ("era", T.LongType()), ("ts", T.TimestampType()),
    ("avg_validator_staking_rewards", T.DoubleType()), ("total_era_rewards", T.DoubleType()),
    ("active_validator_cnt", T.LongType()), ("year", T.IntegerType()), ("month", T.IntegerType()),
)
EDGE_STORE_SCHEMA = _schema(
    ("nominator", T.StringType()), ("era", T.LongType()), ("ts", T.TimestampType()),
    ("date", T.DateType()), ("target", T.StringType()), ("record_key", T.StringType()),
    ("year", T.IntegerType()), ("month", T.IntegerType()),
)
COUNT_SCHEMA = _schema(
    ("validator", T.StringType()), ("era", T.LongType()), ("ts", T.TimestampType()),
    ("nominatorcnt", T.LongType()), ("year", T.IntegerType()), ("month", T.IntegerType()),
)
