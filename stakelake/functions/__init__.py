"""Column expressions shared by the operators: UTC calendar, row keys, JSON, yields."""

from stakelake.functions.keys import row_hash, strip_quotes, short_label
from stakelake.functions.time import utc_date, utc_timestamp_text, day_start, window_instants
from stakelake.functions.json import cut_at_null, targets_array, valid_json, with_checked_json
from stakelake.functions.yields import (
    ERAS_PER_YEAR,
    staking_apr,
    effective_apr,
    normalized_apr,
)

__all__ = [
    "row_hash",
    "strip_quotes",
    "short_label",
    "utc_date",
    "utc_timestamp_text",
    "day_start",
    "window_instants",
    "valid_json",
    "with_checked_json",
    "targets_array",
    "cut_at_null",
    "ERAS_PER_YEAR",
    "staking_apr",
    "effective_apr",
    "normalized_apr",
]
