"""Removal of word sequences that occur more than once in a corpus.

A window is a run of `window` consecutive words. Each window belongs to its smallest `GRAM`-word
hash, so equal windows belong together wherever they stand, and neighbouring windows mostly share
one and form a stretch. Stretches whose hash occurs once in the corpus are done: none of their
windows is repeated. Of the others, each different stretch goes once to the shard of its hash, with
its number of occurrences as weight.
There a compressed FM-index is built over the shard's stretches, and a backward search gives the
matching statistics of each stretch. Windows matched in full more than once are repeated.

Where many different stretches share a hash, their windows part ways: each different window is a text
of its own, weighted in the same way, and goes to the shard of its own words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelake.llm.common import SLICE_BYTES, map_arrow, portions, range_hashes, saved, shingle_hashes, utf8, word_hashes
from stakelake.llm.fm_index import FMIndex

#: Words hashed together to find the shard of a window; shorter repeated lines crowd no shard.
GRAM = 16
#: Words of the texts in one index, about, and most stretches of one hash that stay whole.
INDEX_WORDS, SHARED = 1 << 18, 1000
#: Every byte but ASCII white space belongs to words.
SYMBOLS = np.array([0 if b == 32 or 9 <= b <= 13 else b + 1 for b in range(256)], np.uint64)


def stretches(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Of each stretch: its smallest gram hash, the hash of all its words, its first window, its
    number of windows, and whether it may hold a window twice, because grams recur close by."""
    gram, parts = min(GRAM, window), []
    for at in range(0, max(0, len(words) - window + 1), SLICE_BYTES // 2):
        some = words[at : at + SLICE_BYTES // 2 + window - 1]
        grams, reach = shingle_hashes(some, gram), 1
        span = window - gram + 1
        low, recurs = grams, np.zeros(len(grams) + 1, np.int64)
        for distance in range(1, min(span, len(grams) - 1) + 1):
            recurs[1:][np.flatnonzero(grams[:-distance] == grams[distance:])] = 1
        recurs = np.cumsum(recurs)
        while reach * 2 <= span:
            low, reach = np.minimum(low[:-reach], low[reach:]), reach * 2
        if reach < span:
            low = np.minimum(low[: reach - span], low[span - reach :])
        first = np.concatenate(([0], np.flatnonzero(np.diff(low)) + 1))
        count = np.diff(np.append(first, len(low)))
        content = range_hashes(some, first, first + count + window - 1)
        parts.append((low[first], content, first + at, count, recurs[first + count + span - 1] > recurs[first]))
    if not parts:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, bool))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _list_stretches(docs: DataFrame, window: int) -> DataFrame:
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [stretches(word_hashes(t, SYMBOLS), window) for t in utf8(batch.column(2))]
        sizes = [len(f[0]) for f in found]
        key, content, first, count, recurs = (np.concatenate(x) for x in zip(*found, strict=True))
        own = [np.repeat(batch.column(k).to_numpy(), sizes) for k in (0, 1)]
        columns = [*own, key.view(np.int64), content.view(np.int64), first.astype(np.int32), count.astype(np.int32), recurs]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    names = ["row", "row2", "key", "content", "first", "windows", "recurs"]
    return map_arrow(docs.select("row", "row2", "text"), step, "row long, row2 int, key long, content long, first int, windows int, recurs boolean")


def _read_stretches(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """The words of the wanted stretches, as hashes; `wanted` names one place and the weight of each."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for text, refs in zip(utf8(batch.column(0)), batch.column(1).to_pylist(), strict=True):
            words = word_hashes(text, SYMBOLS).view(np.int64)
            for r in refs:
                out.append((r["key"], r["content"], r["weight"], words[r["first"] : r["first"] + r["windows"] + window - 1]))
        return pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*out, strict=True), kinds, strict=True)], ["key", "content", "weight", "words"]
        )

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
    by_row = wanted.groupBy("row", "row2").agg(F.collect_list(F.struct("key", "content", "weight", "first", "windows")).alias("refs"))
    return map_arrow(
        docs.join(by_row, ["row", "row2"]).dropDuplicates(["row", "row2"]).select("text", "refs"),
        step,
        "key long, content long, weight long, words array<long>",
    )


def _single_windows(texts: DataFrame, window: int) -> DataFrame:
    """Each window of some stretches: its place `k` there, its words and their hash."""
    return (
        texts.withColumn("k", F.explode(F.sequence(F.lit(0), F.size("words") - window)))
        .withColumn("words", F.slice("words", F.col("k") + 1, window))
        .withColumn("same", F.xxhash64("words"))
    )


def _deal(whole: DataFrame, crowded: DataFrame, window: int) -> DataFrame:
    """The texts to index. Those of one `shard` hold all there is of their windows."""
    single = _single_windows(crowded, window).groupBy("key", "same", "words").agg(F.sum("weight").alias("weight"))
    return whole.select(F.col("key").alias("shard"), "key", "content", F.lit(False).alias("single"), "weight", "words").unionByName(
        single.select(F.col("same").alias("shard"), "key", F.col("same").alias("content"), F.lit(True).alias("single"), "weight", "words")
    )


def _find_repeated(texts: DataFrame, window: int) -> DataFrame:
    """Per stretch: which of its windows the corpus holds more than once."""
    crowds = texts.groupBy("key").count().where(F.col("count") > SHARED).select("key")
    crowded = texts.join(crowds, "key")

    def search(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        words = table["words"].combine_chunks()
        words = words.chunk(0) if isinstance(words, pa.ChunkedArray) else words
        flat, sizes = words.flatten().to_numpy(), np.diff(words.offsets.to_numpy())
        index = FMIndex(flat, sizes, window, table["weight"].to_numpy())
        counts = sizes - window + 1
        starts = np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        length, times = index.matches(flat, starts + window, window)
        repeated = (length == window) & (times > 1)
        before = np.concatenate(([0], np.cumsum(repeated)))[np.concatenate(([0], np.cumsum(counts)))]
        places = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        hits = pa.ListArray.from_arrays(before.astype(np.int32), places[repeated].astype(np.int32))
        found = pa.RecordBatch.from_arrays(
            [*(table[c].combine_chunks() for c in ("key", "content", "single")), hits], ["key", "content", "single", "hits"]
        )
        return found.filter(pa.array(np.diff(before) > 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in portions(batches):
            if held and size > INDEX_WORDS:
                here = batch.column(0).to_numpy() == held[-1].column(0)[-1].as_py()
                cut = int(here.sum()) if here[0] else 0
                if cut < batch.num_rows:  # the last shard is complete
                    yield search([*held, batch.slice(0, cut)])
                    held, size, batch = [], 0, batch.slice(cut)
            held.append(batch)
            size += batch.nbytes // 8
        if held:
            yield search(held)

    found = saved(
        _deal(texts.join(crowds, "key", "left_anti"), crowded, window)
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(run, "key long, content long, single boolean, hits array<int>"),
        "repeated-windows",
    )
    again = found.where("single").select("key", F.col("content").alias("same"))
    of_crowded = (
        _single_windows(crowded, window)
        .select("key", "content", "k", "same")
        .join(again, ["key", "same"])
        .groupBy("key", "content")
        .agg(F.collect_list("k").alias("hits"))
    )
    return found.where("NOT single").select("key", "content", "hits").unionByName(of_crowded)


def remove_repeated_sequences(
    docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: its id, its number of words, how many were removed, and the kept text.

    A word is removed if a window over it holds a word sequence that also starts anywhere else in
    the corpus, in the same document included. Words are what ASCII white space parts, unchanged;
    kept ones are joined by one space. Null and empty texts have no words. Repeated rows repeat each
    other's windows. Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.xxhash64(id_col, text_col).alias("row"),
        F.hash(text_col, id_col).alias("row2"),
    )
    every = saved(_list_stretches(rows, window), "stretches")
    shared = (
        every.groupBy("key")
        .agg(F.count("*").alias("n"), F.max("recurs").alias("recurs"))
        .where("n > 1 OR recurs")
        .select("key")
    )
    met = saved(every.join(shared, "key"), "shared-stretches")
    place = F.struct("row", "row2", "first", "windows")
    different = met.groupBy("key", "content").agg(F.count("*").alias("weight"), F.min(place).alias("at"))
    words = saved(_read_stretches(rows, different.select("key", "content", "weight", "at.*"), window), "stretch-words")
    judged = saved(_find_repeated(words, window), "judged-stretches")
    found = met.join(judged, ["key", "content"]).select(
        "row", "row2", F.transform("hits", lambda k: k + F.col("first")).alias("windows")
    )
    by_row = found.groupBy("row", "row2").agg(F.flatten(F.collect_list("windows")).alias("windows"))

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        total, removed, texts = [], [], []
        for text, windows in zip(utf8(batch.column(1)), batch.column(2), strict=True):
            words = text.split()
            change = np.zeros(len(words) + 1, np.int64)
            if windows.is_valid:
                starts = np.unique(windows.values.to_numpy())
                change[starts] += 1
                change[starts + window] -= 1
            stay = np.cumsum(change[:-1]) == 0
            total.append(len(words))
            removed.append(len(words) - int(stay.sum()))
            texts.append(b" ".join([w for w, s in zip(words, stay.tolist(), strict=True) if s] if removed[-1] else words))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(total), pa.array(removed), pa.array(texts, pa.binary()).cast(pa.string())],
            [id_col, "n_words", "n_removed", text_col],
        )

    kind = docs.schema[id_col].dataType.simpleString()
    return map_arrow(
        rows.join(by_row, ["row", "row2"], "left").select("id", "text", "windows"),
        keep,
        f"`{id_col}` {kind}, n_words long, n_removed long, `{text_col}` string",
    )

