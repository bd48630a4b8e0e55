"""Stored tables that are replaced as a whole, version by version.

Every version lies in a folder of its own. Only when it is complete does a small numbered file under
`_versions/` name it, and the file with the highest number names the current version. So readers find a
whole table at every moment, and a job that stops anywhere leaves the version before it current. Older
versions stay for readers that have begun on them and for whoever looks after the storage.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from stakelake.runtime import HadoopFS, parquet_micros
from stakelake.sources.lake import COMPRESSION, in_time_order

VERSIONS = "_versions"


def _named(fs: HadoopFS, table: str) -> list[str]:
    return sorted(name for name in fs.children(f"{table}/{VERSIONS}") if name[0].isdigit())


def version_log(spark: SparkSession, table: str) -> list[dict]:
    """What was noted with each version, oldest first; `version` counts from 1, `folder` holds the data."""
    fs = HadoopFS(spark, table)
    return [json.loads(fs.read_text(f"{table}/{VERSIONS}/{name}")) for name in _named(fs, table)]


def current_folder(spark: SparkSession, table: str) -> str | None:
    """Where the current version lies; None before the first."""
    fs = HadoopFS(spark, table)
    names = _named(fs, table)
    return json.loads(fs.read_text(f"{table}/{VERSIONS}/{names[-1]}"))["folder"] if names else None


def write_version(spark: SparkSession, df: DataFrame, table: str, partition_by=()) -> str:
    """Write the rows to a new folder that no reader knows yet, and return it. Each task writes what it has."""
    folder = f"{table.rstrip('/')}/{uuid.uuid4().hex}"
    with parquet_micros(spark):
        if partition_by:
            in_time_order(df, partition_by, dealt=True).write.partitionBy(*partition_by).parquet(folder, compression=COMPRESSION)
        else:
            df.write.parquet(folder, compression=COMPRESSION)
    return folder


def make_current(spark: SparkSession, table: str, folder: str, **notes) -> None:
    """Make a written version the current one, with notes for the log. A table has one writer at a time."""
    fs = HadoopFS(spark, table)
    names = _named(fs, table)
    number = int(names[-1].split(".")[0]) + 1 if names else 1
    entry = {"version": number, "folder": folder, **notes}
    fs.write_text(f"{table}/{VERSIONS}/{number:09d}.json", json.dumps(entry))


def materialize_table(spark: SparkSession, df: DataFrame, table: str, partition_by=()) -> str:
    """Fully replace a stored table with df's rows; return the folder of the new version."""
    folder = write_version(spark, df, table, partition_by)
    make_current(spark, table, folder)
    return folder
