"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint is cut into blocks so small in number that two fingerprints within the distance
differ by at most one bit in some block. The anchors of a block are the words of a covering
code: the Hamming code on 15 of its bits, which has exactly one code word within one bit of any
value, and every value of its other bits. A fingerprint is at home at its nearest anchor, one bit
away at most, and is replicated to every anchor within that covering radius plus one. So two
fingerprints that are one bit apart in a block meet at the home of either. At each anchor the
homes are compared with all that came, and only links that join separate groups go on.

In a large corpus many unrelated fingerprints share an anchor. Such a crowd is split by the bits
outside the block, so a fingerprint is still compared with few others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelake.llm.common import map_arrow, saved, utf8
from stakelake.operators.graph import connected_components

HASH_SEED = 42
#: Shingles whose bits are counted at once.
COUNTED = 1 << 16
#: Pairs compared at once.
PAIRS = 1 << 21
#: Links joined between two looks at which others are still needed.
JOINED = 1 << 12
#: From this size on, an anchor's fingerprints are split before they are compared.
CROWD = 256


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text with fewer
    words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    spans = list(zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True))
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(spans), COUNTED):
        hashes = b"".join([digest(joined[s:e], HASH_SEED) for s, e in spans[at : at + COUNTED]])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(counts * 2 > len(spans)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_col="doc_id", text_col="text") -> DataFrame:
    """Per document: its id and its fingerprint as a signed long."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([fingerprint(t, shingle_words) for t in utf8(batch.column(1))], np.uint64)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(found.view(np.int64))], [id_col, "fingerprint"]
        )

    kind = docs.schema[id_col].dataType.simpleString()
    return map_arrow(docs.select(id_col, text_col), step, f"`{id_col}` {kind}, fingerprint long")


@cache
def _hamming() -> tuple[np.ndarray, np.ndarray]:
    """For each 15-bit value: the nearest code word, and the code words two bits away (or -1)."""
    values = np.arange(1 << 15)
    syndrome = np.zeros(1 << 15, np.int64)
    for bit in range(15):
        syndrome ^= np.where(values >> bit & 1, bit + 1, 0)
    nearest = values ^ np.where(syndrome > 0, 1 << np.maximum(syndrome - 1, 0), 0)
    around = np.full((1 << 15, 7), -1)
    pairs = [[(i, i ^ s) for i in range(1, 16) if i < i ^ s < 16] for s in range(16)]
    for s in range(1, 16):
        rows = np.flatnonzero(syndrome == s)
        for k, (i, j) in enumerate(pairs[s]):
            around[rows, k] = rows ^ (1 << i - 1) ^ (1 << j - 1)
    return nearest, around


def block_widths(max_bits: int) -> list[int]:
    """Bits of each block: so many blocks that one holds at most one of the differing bits."""
    blocks = max(1, max_bits // 2 + 1)
    widths = [64 // blocks + (k < 64 % blocks) for k in range(blocks)]
    if widths[-1] < 15:
        raise ValueError(f"max_bits is {max_bits}; anchors need blocks of 15 bits, so 7 at most")
    return widths


def anchors(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every (anchor, index of the fingerprint, whether it is at home there)."""
    nearest, around = _hamming()
    found, low_bit = [], 0
    each = np.arange(len(prints))
    for block, width in enumerate(block_widths(max_bits)):
        value = (prints >> np.uint64(low_bit)).astype(np.int64) & (1 << width) - 1
        low_bit += width
        low, high = value & 0x7FFF, value >> 15
        name = lambda code, rest, block=block: block << 52 | rest << 15 | code
        found.append((name(nearest[low], high), each, np.ones(len(each), bool)))
        for code in around[low].T:
            there = code >= 0
            found.append((name(code, high)[there], each[there], np.zeros(there.sum(), bool)))
        for bit in range(width - 15):
            found.append((name(nearest[low], high ^ 1 << bit), each, np.zeros(len(each), bool)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


class _Groups:
    """Groups of the numbers 0 to n - 1, joined link by link."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
        """Join along the links; return those that joined separate groups."""
        used = []
        while a.size:
            for x, y in zip(a[:JOINED].tolist(), b[:JOINED].tolist(), strict=True):
                p, q = self.root(x), self.root(y)
                if p != q:
                    self.parent[max(p, q)] = min(p, q)
                    used.append((x, y))
            a, b = a[JOINED:], b[JOINED:]
            if a.size:  # pass over links within the groups so far
                while (self.parent != (above := self.parent[self.parent])).any():
                    self.parent = above
                apart = self.parent[a] != self.parent[b]
                a, b = a[apart], b[apart]
        return used


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether fingerprints differ in at most `max_bits` bits."""
    return np.bitwise_count(a ^ b) <= max_bits


def _spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that span each group of near copies.

    Each fingerprint is compared only with those that no group has taken yet, so a large group of
    near copies costs about as many comparisons as it has members.
    """
    left, links = np.arange(len(prints)), []
    while left.size:
        todo, left = [left[0]], left[1:]
        while todo and left.size:
            x = todo.pop()
            near = _near(prints[left], prints[x], max_bits)
            if near.any():
                taken = left[near]
                links += [(x, y) for y in taken]
                todo += taken.tolist()
                left = left[~near]
    return links


def _splits(anchor: int, prints: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Keys for the fingerprints at an anchor; any two within `max_bits` are equal in one of the keys.

    The bits outside the anchor's block are cut into two more slices than bits may differ, so two
    slices are equal, and each pair of slices makes a key.
    """
    widths = block_widths(max_bits)
    block = anchor >> 52
    low, width = sum(widths[:block]), widths[block]
    others = [bit for bit in range(64) if not low <= bit < low + width]
    for pair in combinations(range(max_bits + 2), 2):
        mask = sum(1 << bit for k, bit in enumerate(others) if k % (max_bits + 2) in pair)
        yield prints & np.uint64(mask)


def _grouped_links(
    keys: np.ndarray, who: np.ndarray, prints: np.ndarray, home: np.ndarray, max_bits: int, groups: _Groups, split: bool
) -> list[tuple[int, int]]:
    """Links that join separate groups, found among fingerprints with equal keys.

    The keys are sorted, and `who` tells which fingerprint each belongs to.
    """
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(first, len(keys)))
    found = []
    for at in np.flatnonzero(sizes >= CROWD):
        here = who[first[at] : first[at] + sizes[at]]
        if split:
            for parts in _splits(int(keys[first[at]]), prints[here], max_bits):
                order = np.argsort(parts, kind="stable")
                found += _grouped_links(parts[order], here[order], prints, home, max_bits, groups, False)
        else:
            pairs = np.array(_spanning_links(prints[here], max_bits), np.int64).reshape(-1, 2)
            found += groups.join(*here[pairs.T])
    of = np.repeat(np.arange(len(first)), sizes)
    homes = np.flatnonzero(home[who] & (sizes[of] < CROWD) & (sizes[of] > 1))
    work = np.cumsum(sizes[of[homes]])
    for some in np.split(homes, np.searchsorted(work, np.arange(PAIRS, work[-1] if work.size else 0, PAIRS))):
        n = sizes[of[some]]
        left = np.repeat(who[some], n)
        right = who[np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[of[some]], n)]
        near = _near(prints[left], prints[right], max_bits) & (left != right)
        found += groups.join(left[near], right[near])
    return found


def _links(anchor: np.ndarray, prints: np.ndarray, home: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs of linked fingerprints, enough to connect all that any anchor shows to be linked."""
    each = np.arange(len(prints))
    split = len(block_widths(max_bits)) > 1  # a single block leaves no bits to split by
    found = _grouped_links(anchor, each, prints, home, max_bits, _Groups(len(prints)), split)
    return prints[np.array(found, np.int64).reshape(-1, 2)]


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between different fingerprints within `max_bits`, enough to connect every group."""

    def replicate(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = batch.column(0).to_numpy()
        anchor, which, home = anchors(values.view(np.uint64), max_bits)
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor), pa.array(values[which]), pa.array(home)], ["anchor", "fingerprint", "home"]
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, ...]] = []

        def out(rows):
            anchor, values, home = (np.concatenate(x) for x in zip(*rows, strict=True))
            pairs = _links(anchor, values.view(np.uint64), home, max_bits).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns)
            cut = int(np.searchsorted(rows[0], rows[0][-1]))  # the last anchor may go on
            if cut:
                yield out([*kept, tuple(x[:cut] for x in rows)])
                kept = []
            kept.append(tuple(x[cut:] for x in rows))
        if kept:
            yield out(kept)

    placed = map_arrow(prints.select("fingerprint"), replicate, "anchor long, fingerprint long, home boolean")
    return (
        placed.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(compare, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: its fingerprint (a signed long) and its component's smallest document id.

    Documents are linked when their fingerprints differ in at most `max_bits` bits, and a
    component holds all that such links reach. Null and empty texts have fingerprint 0 and are
    linked like any other; repeated rows each get a row; columns besides id and text are ignored.
    """
    each = saved(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = saved(each.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints")
    labels = connected_components(links(distinct, max_bits))
    grouped = distinct.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return each.join(classes, "fingerprint").select(id_col, "fingerprint", "component_id")
