"""Packing whole documents into as few training sequences as possible.

Only documents longer than a sequence are cut. How the pieces are best combined depends on their lengths
alone, so the packing is planned from the number of pieces of each length, a table no longer than a
sequence has tokens. Then each piece takes the next free place of its length: tasks number their pieces
of each length, and the counts of the tasks before tell where a task's numbers start.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelake.llm.bin_completion import Filling, pack_sizes
from stakelake.llm.common import portions, saved
from stakelake.llm.encoding import ENCODED_BYTES, word_encoder


def _cut_documents(docs: DataFrame, definition: str, end_id: int, length: int) -> DataFrame:
    """The pieces of all documents, each with its number among the task's pieces of its length."""
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "part", "number", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = word_encoder(definition), TaskContext.get().partitionId(), [0] * (length + 1)
        for batch in portions(batches, ENCODED_BYTES):
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1)), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    own = ids[at : at + 4 * length]
                    size = len(own) // 4
                    rows.append((doc_id, piece, at // 4, size, part, seen[size], own))
                    seen[size] += 1
            if rows:
                kinds = [batch.schema.types[0], pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
                columns = zip(zip(*rows, strict=True), kinds, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in columns], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, part int, number long, ids binary"
    )


def places(packing: list[tuple[Filling, int]]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go: runs of places, sorted by length and first piece.

    Of a run's pieces, counted from 0 on, `copies` go into each of its sequences, side by side from `offset` on.
    """
    rows, taken, sequence = [], {}, 0
    for filling, bins in packing:
        offset = 0
        for size, copies in filling:
            first = taken.get(size, 0)
            taken[size] = first + bins * copies
            rows.append((size, first, taken[size], sequence, copies, offset))
            offset += size * copies
        sequence += bins
    columns = np.array(sorted(rows), np.int64).reshape(-1, 6).T
    return dict(zip(("length", "first", "stop", "sequence", "copies", "offset"), columns, strict=True))


def _places_of_tasks(counts: DataFrame, runs: dict[str, np.ndarray]) -> DataFrame:
    """Which runs the pieces of each task and length take; `first` and `stop` count as the task does."""
    runs_from = np.searchsorted(runs["length"], np.arange(runs["length"].max(initial=0) + 2))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, lengths, before, n = (c.to_numpy() for c in batch.columns)
            low, high = [], []
            for length, at, to in zip(lengths.tolist(), before.tolist(), (before + n).tolist(), strict=True):
                begin, end = runs_from[length], runs_from[length + 1]
                low.append(begin + np.searchsorted(runs["stop"][begin:end], at, "right"))
                high.append(begin + np.searchsorted(runs["first"][begin:end], to, "left"))
            low, sizes = np.array(low, np.int64), np.array(high, np.int64) - np.array(low, np.int64)
            row = np.repeat(np.arange(len(low)), sizes)
            run = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[row]
            yield pa.RecordBatch.from_pydict(
                {"part": part[row], "length": lengths[row]}
                | {c: runs[c][run] - before[row] for c in ("first", "stop")}
                | {c: runs[c][run] for c in ("sequence", "copies", "offset")}
            )

    return counts.select("part", "length", "before", "n").mapInArrow(
        find, "part int, length long, first long, stop long, sequence long, copies long, offset long"
    )


def pack_whole_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    end_id: int = 1,
    length: int = 4096,
    effort: int = 5000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document, or per piece of `length` tokens of a longer one, placed in as few sequences as can be found.

    Columns: doc_id, piece (from 0), start (tokens of the document before the piece), length, sequence_id,
    offset (in the sequence, without gaps) and ids (the piece's tokens, little-endian unsigned 32-bit). A null
    or empty text is the end id alone, repeated rows are packed once each, other columns are ignored, and no
    rows give no pieces. `effort` limits the search for a better packing where the first is not proven to be
    the best (see `pack_sizes`). `tokenizer_file` is a `tokenizers` JSON file, by default word_bpe_49k.json in
    TOKENIZER_DIR, of the kind that `encoding.WordEncoder` describes.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    pieces = saved(_cut_documents(rows, definition, end_id, length), "whole-pieces")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = saved(
        pieces.groupBy("part", "length")
        .agg(F.count("*").alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))),
        "piece-counts",
    )
    of_length = [0] * (length + 1)
    for size, n in counts.groupBy("length").agg(F.sum("n")).collect():  # at most `length` rows
        of_length[size] = n
    found = _places_of_tasks(counts, places(pack_sizes(of_length, length, effort)))
    nth = F.col("number") - F.col("first")
    return (
        # The places grow with the tasks. They are the side to hash, so the tokens need no sorting.
        pieces.join(found.hint("shuffle_hash"), ["part", "length"])
        .where("number >= first AND number < stop")
        .select(
            "doc_id", "piece", "start", "length",
            (F.col("sequence") + F.floor(nth / F.col("copies"))).alias("sequence_id"),
            (F.col("offset") + nth % F.col("copies") * F.col("length")).alias("offset"),
            "ids",
        )
    )
