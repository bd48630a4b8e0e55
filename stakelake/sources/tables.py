"""Tables stored as `<folder>/<name>.parquet`, conformed to the 30 source columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelake.schema import raw_schema


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def conform_to_raw(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Select the 30 source columns by name and type; columns the input lacks are NULL.

    `ts_col` is the name of the event time, in the input and in the result.
    Extra columns are dropped, so narrow older exports and wider newer ones
    read as one table.
    """
    present = set(df.columns)
    cols = []
    for name, dtype in ((f.name, f.dataType) for f in raw_schema(ts_col)):
        if name in present:
            c = F.col(name)
            if df.schema[name].dataType != dtype:
                c = c.cast(dtype)
            cols.append(c.alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def read_stakings(spark: SparkSession, tables_dir: str, name: str = "stakings_raw") -> DataFrame:
    """A snapshot export conformed to the source layout."""
    return conform_to_raw(read_table(spark, tables_dir, name))
