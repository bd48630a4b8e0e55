"""Replay scheduled ingest requests, in order, against one lake, resumable after a stop.

Each finished request leaves a small JSON record under `<lake>/_requests/`,
written together with its published months. A new run skips requests that
already have a record and returns their recorded outcome, so a restart
resumes at the first unfinished request and yields the same rows and lake.

A request whose rows collide on a row key stops the run. `replay_with_recovery`
sets such rows aside, notes the failed attempt and resumes at that request.
"""

from __future__ import annotations

import json
import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelake.plans.ingest import KeyConflictError, conflicting_rows, incremental_ingest
from stakelake.runtime import HadoopFS, shared_root
from stakelake.sources.lake import lake_scan, recover_lake

RESULT_SCHEMA = "request_id long, action string, rows_written long, lake_rows long"
ATTEMPT_SCHEMA = "request_id long, attempt int, action string, conflict_rows long, rows_written long, lake_rows long"


def _log(lake: str) -> str:
    return f"{lake}/_requests"


def _in_order(requests: DataFrame) -> list:
    """The request list is a small control table; it drives a loop of Spark jobs."""
    return requests.orderBy("requested_at", "request_id").collect()


def replay_load_requests(
    spark: SparkSession,
    requests: DataFrame,
    source_for: Callable[[str], DataFrame],
    lake: str,
    stop_after: int | None = None,
    after_each: Callable[[dict], None] | None = None,
) -> DataFrame:
    """Run every request (requested_at order, ties by request_id) and return one row per request.

    `requests` has request_id, requested_at, source_table, window_start,
    window_end and force (NULL means false). `source_for(name)` opens a
    source table. A key conflict raises and stops the run, leaving the lake as
    it was before that request. `stop_after` ends the run early after that
    many newly executed requests, as an orderly stop. `after_each` gets the
    record of every finished request, also of those finished by an earlier run,
    before the next one changes the lake.
    """
    shared_root(spark)
    recover_lake(spark, lake)
    fs = HadoopFS(spark, lake)
    rows = []
    executed = 0
    lake_rows = None
    for req in _in_order(requests):
        rid = int(req["request_id"])
        record = f"{_log(lake)}/{rid}.json"
        if not fs.exists(record):
            if stop_after is not None and executed >= stop_after:
                break
            # After a failed attempt, what collided is set aside and the rest must be loaded.
            failed = fs.exists(f"{_log(lake)}/{rid}.failed.json")
            incremental_ingest(
                spark,
                source_for(req["source_table"]),
                lake,
                req["window_start"],
                req["window_end"],
                force=failed or bool(req["force"]),
                without_conflicts=failed,
                record_to=record,
                record_fields={"request_id": rid},
                lake_rows=lake_rows,
            )
            executed += 1
        done = json.loads(fs.read_text(record))
        rows.append((rid, done["action"], int(done["rows_written"]), int(done["lake_rows"])))
        lake_rows = int(done["lake_rows"])
        if after_each:
            after_each(done)
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def _set_aside(spark: SparkSession, request, source: DataFrame, lake: str, quarantine: str) -> None:
    """Write the colliding rows of a failed request to its part of the quarantine, then note the failure."""
    rid = int(request["request_id"])
    fs, part = HadoopFS(spark, quarantine), f"{quarantine}/request_id={rid}"
    if not fs.exists(part):
        # Written under a hidden name first, so a part is whole if it exists.
        unfinished = f"{quarantine}/_unfinished/{rid}-{uuid.uuid4().hex}"
        bad = conflicting_rows(source, request["window_start"], request["window_end"])
        bad.write.parquet(unfinished)
        fs.rename(unfinished, part)
    note = {
        "request_id": rid,
        "conflict_rows": spark.read.parquet(part).count(),
        "lake_rows": lake_scan(spark, lake).count(),
    }
    HadoopFS(spark, lake).write_text(f"{_log(lake)}/{rid}.failed.json", json.dumps(note))


def replay_with_recovery(
    spark: SparkSession,
    requests: DataFrame,
    source_for: Callable[[str], DataFrame],
    lake: str,
    quarantine: str,
) -> DataFrame:
    """Run every request like `replay_load_requests`, and recover from those that fail on colliding rows.

    All rows that share a row key with a different row of their request go to the Parquet table
    `quarantine`, partitioned by request_id, and the run resumes at that request with the others, whatever
    the fingerprints say. One row per attempt: request_id, attempt (2 after a failure), action ('failed', or
    as in `replay_load_requests`), conflict_rows (of a failed attempt), rows_written and lake_rows. Stopped
    at any point, also during a recovery, another call goes on where it was and gives the same rows.
    """
    by_id = {int(r["request_id"]): r for r in _in_order(requests)}
    fs = HadoopFS(spark, lake)
    failure = lambda rid: f"{_log(lake)}/{rid}.failed.json"
    while True:
        try:
            done = replay_load_requests(spark, requests, source_for, lake)
            break
        except KeyConflictError:
            # It stopped at the first request without a record.
            rid = next(r for r in by_id if not fs.exists(f"{_log(lake)}/{r}.json"))
            if fs.exists(failure(rid)):
                raise
            _set_aside(spark, by_id[rid], source_for(by_id[rid]["source_table"]), lake, quarantine)
    failed = {rid: json.loads(fs.read_text(failure(rid))) for rid in by_id if fs.exists(failure(rid))}
    attempts = spark.createDataFrame(
        [(rid, 1, "failed", n["conflict_rows"], 0, n["lake_rows"]) for rid, n in failed.items()], ATTEMPT_SCHEMA
    )
    second = F.col("request_id").isin(list(failed)).cast("int") + 1
    return attempts.unionByName(
        done.withColumns({"attempt": second, "conflict_rows": F.lit(0).cast("long")})
    )
