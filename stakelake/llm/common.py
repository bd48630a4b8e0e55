"""What the corpus operators share: saved intermediate tables, Arrow maps and word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stakelake.runtime import fresh_dir

#: Bytes of text that the vectorised helpers handle at once; longer texts go in slices.
SLICE_BYTES = 1 << 20
#: Bytes of a batch that a step gets at once, about.
PORTION_BYTES = 2 << 20


def saved(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once as Parquet under the shared checkpoint folder and read back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def portions(batches: Iterator[pa.RecordBatch], size: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes, so that a step's arrays stay small."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def map_arrow(
    df: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType
) -> DataFrame:
    """Apply a function of one small Arrow batch to all rows of a DataFrame."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(step, portions(batches))

    return df.mapInArrow(run, schema)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a column as UTF-8; a null counts as an empty text."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64) -> np.ndarray:
    out = np.full(SLICE_BYTES + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {}


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(text: bytes, symbols: np.ndarray) -> np.ndarray:
    """A 64-bit hash per word of a text, in order.

    `symbols` maps each byte to the byte that it counts as, or to 0 where it separates words.
    """
    if not _tables:
        _tables.update(up=_powers(_BASE), down=_powers(_INVERSE))
    parts, at = [], 0
    begun, scale = np.zeros(1, np.uint64), np.ones(1, np.uint64)  # of a word longer than a slice
    while at < len(text):
        stop = min(len(text), at + SLICE_BYTES)
        codes = symbols[np.frombuffer(text, np.uint8, stop - at, at)]
        if stop < len(text):  # end the slice after its last separator
            gaps = np.flatnonzero(codes == 0)
            if gaps.size:
                stop = at + int(gaps[-1]) + 1
                codes = codes[: stop - at]
            else:
                begun = begun + scale * np.sum(codes * _tables["up"][: len(codes)], dtype=np.uint64)
                scale = scale * _tables["up"][len(codes)]
                at = stop
                continue
        inside = np.zeros(len(codes) + 2, np.int8)
        inside[1:-1] = codes != 0
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _tables["up"][: len(codes)], out=sums[1:])
        words = (sums[ends] - sums[starts]) * _tables["down"][starts]
        if scale[0] != 1:
            if codes[0]:
                words[:1] = begun + scale * words[:1]
            else:
                words = np.concatenate((begun, words))
            begun, scale = np.zeros(1, np.uint64), np.ones(1, np.uint64)
        parts.append(_mix(words))
        at = stop
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def range_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of a sequence of at most `SLICE_BYTES` word hashes."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _tables["up"][: len(words)], out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * _tables["down"][starts])


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash per run of `length` consecutive words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, length):
        out *= _BASE
        out += words[k : k + n]
    return _mix(out)
