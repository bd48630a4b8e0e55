"""Packing tokenized documents into training sequences of a fixed length.

Each partition packs its documents as they come, with a fixed number of open windows. What is left
of a document after its full sequences goes whole into the window that it fills best. If it fits in
none, it is cut: its head fills up the fullest window, which is complete and leaves, and the rest
is placed again. In the end the windows still open, a bounded number per partition, are merged:
their contents are laid end to end and cut into full sequences, and the last stretch into sequences
whose lengths are powers of two. So no sequence needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelake.llm.common import portions, saved
from stakelake.llm.encoding import ENCODED_BYTES, word_encoder

#: Tokens of output that a task gathers before it hands them on.
HANDED_ON = 1 << 21
#: Sequence ids of a partition start at its number times this.
IDS_EACH = 1 << 36


class OpenWindows:
    """A fixed number of sequences being filled, and the complete ones."""

    def __init__(self, length: int, count: int):
        self.length, self.count = length, count
        self.windows: list[list] = []  # [tokens so far, pieces]
        self.done: list[list] = []

    def place(self, start: int, size: int, doc: int) -> None:
        """Place `size` tokens of a document from `start` on, best fit first."""
        while size >= self.length:
            self.done.append([(doc, start, self.length)])
            start, size = start + self.length, size - self.length
        while size:
            free = [(self.length - used, k) for k, (used, _) in enumerate(self.windows)]
            fits = [x for x in free if x[0] >= size]
            if fits:
                k = min(fits)[1]
            elif len(self.windows) < self.count:
                self.windows.append([0, []])
                k = len(self.windows) - 1
            else:
                k = min(free)[1]
            part = min(size, self.length - self.windows[k][0])
            self.windows[k][0] += part
            self.windows[k][1].append((doc, start, part))
            start, size = start + part, size - part
            if self.windows[k][0] == self.length:
                self.done.append(self.windows.pop(k)[1])


def _pack_partitions(docs: DataFrame, definition: str, end_id: int, length: int, windows: int) -> DataFrame:
    """Pieces of full sequences, and those of the windows left open (`open` is true)."""
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = word_encoder(definition), OpenWindows(length, windows)
        tokens: dict[int, tuple] = {}  # by running number: doc id, ids, tokens not yet handed on
        sequence, number, waiting = TaskContext.get().partitionId() * IDS_EACH, 0, 0

        def rows(sequences: list[list], is_open: bool) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for pieces in sequences:
                offset = 0
                for doc, start, size in pieces:
                    doc_id, ids, left = tokens[doc]
                    out.append((doc_id, start, size, len(ids) // 4, sequence, offset, is_open, ids[4 * start : 4 * (start + size)]))
                    offset += size
                    if left == size:
                        del tokens[doc]
                    else:
                        tokens[doc] = doc_id, ids, left - size
                sequence += 1
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*out, strict=True), kinds, strict=True)], names
            )

        for batch in portions(batches, ENCODED_BYTES):
            doc_ids = batch.column(0).to_pylist()
            kinds = [batch.schema.types[0], *[pa.int64()] * 5, pa.bool_(), pa.binary()]
            for doc_id, ids in zip(doc_ids, encode(batch.column(1)), strict=True):
                ids += end
                tokens[number] = doc_id, ids, len(ids) // 4
                packer.place(0, len(ids) // 4, number)
                number, waiting = number + 1, waiting + len(ids) // 4
                if waiting > HANDED_ON and packer.done:
                    yield rows(packer.done, False)
                    packer.done, waiting = [], 0
        if packer.done:
            yield rows(packer.done, False)
        if packer.windows:
            yield rows([pieces for _, pieces in packer.windows], True)

    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "open", "ids"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        pack,
        f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, open boolean, ids binary",
    )


def _merge_leftovers(pieces: DataFrame, length: int) -> DataFrame:
    """Lay the open windows end to end and cut them into sequences of full or power-of-two length."""
    # One row per partition: its left tokens and those of the partitions before it.
    part = F.floor(F.col("sequence_id") / F.lit(IDS_EACH))
    sums = pieces.groupBy(part.alias("_part")).agg(F.sum("length").alias("_left"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    base = sums.select("_part", F.coalesce(F.sum("_left").over(before), F.lit(0)).alias("_base"))
    total = pieces.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    full = total - total % length
    # Where sequences end: each multiple of the length, then the powers of two that make up the rest.
    tail, at = [full], full
    for bit in reversed(range((total - full).bit_length())):
        if (total - full) >> bit & 1:
            at += 1 << bit
            tail.append(at)
    within = Window.partitionBy("_part").orderBy("sequence_id", "offset").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        pieces.withColumn("_part", part)
        .join(F.broadcast(base), "_part")
        .withColumn("_at", F.col("_base") + F.coalesce(F.sum("length").over(within), F.lit(0)))
        .withColumn("_to", F.col("_at") + F.col("length"))
    )
    # The cuts that fall inside a piece, and its own two ends.
    inside = f"transform(sequence(_at div {length}, _to div {length}), k -> k * {length})"
    cuts = F.array_sort(
        F.array_distinct(
            F.concat(
                F.array("_at", "_to"),
                F.expr(f"filter({inside}, c -> c > _at AND c < _to AND c <= {full})"),
                F.filter(F.lit(tail), lambda c: (c > F.col("_at")) & (c < F.col("_to"))),
            )
        )
    )
    cut = placed.withColumn("_cuts", cuts).select(
        "*", F.explode(F.expr("sequence(0, size(_cuts) - 2)")).alias("_k")
    )
    begin, stop = F.col("_cuts")[F.col("_k")], F.col("_cuts")[F.col("_k") + 1]
    starts = F.lit(tail)
    rank = F.size(F.filter(starts, lambda c: c <= F.col("_from")))
    return (
        cut.withColumn("_from", begin)
        .withColumn("_size", stop - begin)
        .withColumn("_skip", F.col("_from") - F.col("_at"))
        .select(
            "doc_id",
            (F.col("start") + F.col("_skip")).alias("start"),
            F.col("_size").alias("length"),
            "doc_tokens",
            # Merged sequences have negative ids, so they never meet a partition's own.
            F.when(F.col("_from") < full, -1 - F.floor(F.col("_from") / length))
            .otherwise(-F.lit(full // length) - rank)
            .cast("long")
            .alias("sequence_id"),
            F.when(F.col("_from") < full, F.col("_from") % length)
            .otherwise(F.col("_from") - F.element_at(F.lit(tail), F.greatest(rank, F.lit(1))))
            .cast("long")
            .alias("offset"),
            F.expr("substring(ids, CAST(4 * _skip + 1 AS INT), CAST(4 * _size AS INT))").alias("ids"),
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    end_id: int = 2,
    length: int = 4096,
    open_windows: int = 32,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document, in sequences of `length` tokens or a power of two.

    Columns: doc_id, start (tokens of the document before the piece), length, doc_tokens (all of
    the document, with the end id after its text), sequence_id, offset (in the sequence) and ids
    (the piece's tokens, little-endian unsigned 32-bit). A null or empty text is the end id alone,
    repeated rows are packed once each, other columns are ignored, and no rows give no pieces.
    `tokenizer_file` is a `tokenizers` JSON file, by default word_bpe_49k.json in TOKENIZER_DIR, of
    the kind that `encoding.WordEncoder` describes.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    pieces = saved(_pack_partitions(rows, definition, end_id, length, open_windows), "packed")
    return pieces.where("NOT open").drop("open").unionByName(
        _merge_leftovers(pieces.where("open").drop("open"), length)
    )
