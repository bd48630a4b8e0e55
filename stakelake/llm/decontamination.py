"""Benchmark items inside longer documents, by size-partitioned MinHash containment search.

Items are partitioned by their number of distinct shingles. The sketch of an item is its smallest
shingle hashes: one more than a document may lack and still count, for the largest item of its
partition. So every document that contains enough of an item holds at least one hash of its
sketch, whatever the document's length. Documents that do are candidates, and their share of the
item's shingles is then counted exactly.

The items are searched for in blocks of a fixed size, each small enough to send to every task.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stakelake.llm.common import portions, shingle_hashes, utf8, word_hashes

#: Items searched for in one pass over the documents, and characters of their text.
BLOCK_ITEMS, BLOCK_CHARS = 20_000, 16 << 20
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: The bytes of words as they are; 0 for those that part words.
SYMBOLS = np.array([b if _WORD.fullmatch(bytes([b])) else 0 for b in range(256)], np.uint64)


def _shingles(words: list[bytes], length: int) -> set[bytes]:
    return {b" ".join(words[k : k + length]) for k in range(len(words) - length + 1)}


def _words(text: bytes) -> list[bytes]:
    return _WORD.findall(text)


class ItemBlock:
    """The sketches and shingles of some items (texts in lower case), ready to be found in documents."""

    def __init__(self, items: list[tuple[object, bytes]], shingle_words: int, least: float):
        self.least, self.items = least, []
        hashes: dict[int, list[np.ndarray]] = {}
        owners: dict[int, list[np.ndarray]] = {}
        for item_id, text in items:
            words = _words(text)
            if not words:
                continue
            length = min(shingle_words, len(words))
            found = np.unique(shingle_hashes(word_hashes(text, SYMBOLS), length))
            largest = (1 << len(found).bit_length()) - 1  # of the item's size partition
            sketch = found[: math.floor((1 - least) * largest + 1e-9) + 1]
            hashes.setdefault(length, []).append(sketch)
            owners.setdefault(length, []).append(np.full(len(sketch), len(self.items)))
            self.items.append((item_id, _shingles(words, length)))
        self.sketches = {}
        for length, parts in hashes.items():
            values, of = np.concatenate(parts), np.concatenate(owners[length])
            order = np.argsort(values, kind="stable")
            self.sketches[length] = values[order], of[order]

    def find(self, text: bytes) -> list[tuple[object, int, int]]:
        """(item id, shingles of the item in the text, shingles of the item) of each item found."""
        hashed, words, out = word_hashes(text, SYMBOLS), None, []
        for length, (values, of) in self.sketches.items():
            own = shingle_hashes(hashed, length)
            at = np.searchsorted(values, own)
            hits = np.unique(own[values[np.minimum(at, len(values) - 1)] == own])
            if not hits.size:
                continue
            words = words or _words(text)
            there = _shingles(words, length)
            first, last = np.searchsorted(values, hits), np.searchsorted(values, hits, "right")
            for k in np.unique(np.concatenate([of[a:b] for a, b in zip(first, last, strict=True)])):
                item_id, shingles = self.items[k]
                common = len(shingles & there)
                if common >= self.least * len(shingles) - 1e-9:
                    out.append((item_id, common, len(shingles)))
        return out


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[object, bytes]]]:
    block, chars = [], 0
    for item_id, text in benchmark.select(id_col, F.lower(text_col)).toLocalIterator():
        if text:
            block.append((item_id, text.encode("utf-8", "replace")))
            chars += len(text)
        if len(block) >= BLOCK_ITEMS or chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    yield block


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item of which it holds `min_containment` or more.

    Columns: the two ids, `shared_shingles`, `item_shingles` and `containment`. Words are runs of
    letters and digits in any case; an item with fewer words than a shingle is one shingle. Items
    and documents without words (null, empty) match nothing; repeated rows each give their matches;
    other columns are ignored.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    texts = docs.select(F.col(id_col).alias("d"), F.lower(text_col).alias("t"))
    doc_type, item_type = docs.schema[id_col].dataType, benchmark.schema[item_id_col].dataType
    schema = (
        f"`{id_col}` {doc_type.simpleString()}, `{item_id_col}` {item_type.simpleString()}, "
        "shared_shingles int, item_shingles int"
    )
    names = [id_col, item_id_col, "shared_shingles", "item_shingles"]
    types = [to_arrow_type(doc_type), to_arrow_type(item_type), pa.int32(), pa.int32()]
    found = None
    for items in _blocks(benchmark, item_id_col, item_text_col):
        sent = docs.sparkSession.sparkContext.broadcast(ItemBlock(items, shingle_words, min_containment))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            block = sent.value
            for batch in portions(batches):
                rows = [
                    (doc_id, *match)
                    for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True)
                    for match in block.find(text)
                ]
                if rows:
                    columns = zip(zip(*rows, strict=True), types, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in columns], names)

        part = texts.mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return found.withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
