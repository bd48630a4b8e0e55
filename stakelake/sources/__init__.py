"""Reading the snapshot source and the Parquet lake, and writing tables."""

from stakelake.sources.tables import read_table, read_stakings, conform_to_raw
from stakelake.sources.extract import extract_date_window, extract_timestamps, read_source
from stakelake.sources.lake import (
    lake_has_data,
    lake_scan,
    lake_scan_window,
    lake_scan_months,
    lake_scan_merged_schema,
    lake_scan_glob,
    publish_months,
    lake_write_partitioned,
    recover_lake,
)
from stakelake.sources.versions import current_folder, materialize_table

__all__ = [
    "read_table",
    "read_stakings",
    "conform_to_raw",
    "extract_date_window",
    "extract_timestamps",
    "read_source",
    "lake_has_data",
    "lake_scan",
    "lake_scan_window",
    "lake_scan_months",
    "lake_scan_merged_schema",
    "lake_scan_glob",
    "publish_months",
    "lake_write_partitioned",
    "current_folder",
    "materialize_table",
    "recover_lake",
]
