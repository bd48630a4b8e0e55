"""Mining hard negatives: differently labelled vectors almost as similar to an anchor as its positives.

Vectors are rotated at random and coded by signs, one bit per dimension, together with how well the code
aligns with the vector. What a code leaves over is coded again, so each level narrows the interval that an
inner product must lie in: its middle comes from counting common bits, its width by Cauchy-Schwarz from the
length of what is left over. Only vectors whose interval still meets the wanted range get an exact score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelake.llm.common import map_arrow, saved

#: Vectors of each side that are compared in one task at a time.
CANDIDATES, ANCHORS = 4096, 1024
#: Codes per vector, and bits per dimension of an anchor.
LEVELS, PLANES = 6, 8
#: Relative allowance for rounding in the bounds.
ROUNDING = 1e-9


def rotate(vectors: np.ndarray, seed: int = 7) -> np.ndarray:
    """Random signs and a Hadamard transform: a rotation of the vectors, filled up with zeros to a power of two."""
    n, dims = vectors.shape
    width = 1 << max(0, dims - 1).bit_length()
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], width)
    out = np.zeros((n, width))
    out[:, :dims] = vectors
    out *= signs
    half = 1
    while half < width:
        pairs = out.reshape(n, -1, 2, half)
        out = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(n, width)
        half *= 2
    return out / np.sqrt(width)


def sign_codes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per vector and level: code bits (as 64-bit words), alignment with the code, length of what is left over."""
    n, width = rotated.shape
    words = -(-width // 64)
    codes, aligned, rest = np.zeros((n, LEVELS, words * 8), np.uint8), np.zeros((n, LEVELS)), np.zeros((n, LEVELS))
    left = rotated.copy()
    for level in range(LEVELS):
        positive = left >= 0
        codes[:, level, : -(-width // 8)] = np.packbits(positive, axis=1)
        code = np.where(positive, 1.0, -1.0) / np.sqrt(width)
        aligned[:, level] = (left * code).sum(axis=1)
        left -= aligned[:, level, None] * code
        rest[:, level] = np.sqrt((left**2).sum(axis=1))
    return codes.view(np.uint64), aligned, rest


class Anchor:
    """A rotated anchor as bit planes, to be multiplied with codes by counting common bits."""

    def __init__(self, rotated: np.ndarray):
        self.width, self.top = len(rotated), (1 << PLANES - 1) - 1
        self.step = max(float(np.abs(rotated).max(initial=0)), 1e-300) / self.top
        whole = np.rint(rotated / self.step)
        self.length, self.error = np.sqrt((whole**2).sum()) * self.step, np.sqrt(((rotated - whole * self.step) ** 2).sum())
        shifted = (whole + self.top).astype(np.uint8)  # from 0 on
        self.sum = int(shifted.sum(dtype=np.int64))
        bits = np.zeros((PLANES, -(-self.width // 64) * 8), np.uint8)
        for plane in range(PLANES):
            bits[plane, : -(-self.width // 8)] = np.packbits(shifted >> plane & 1)
        self.planes = bits.view(np.uint64)

    def times(self, codes: np.ndarray) -> np.ndarray:
        """Inner products with the codes taken as vectors of length 1."""
        count = lambda x: np.bitwise_count(x).sum(axis=1, dtype=np.int64)
        common = sum(count(codes & plane) << k for k, plane in enumerate(self.planes))
        return (2 * common - self.sum - self.top * (2 * count(codes) - self.width)) * (self.step / np.sqrt(self.width))


def within_reach(
    anchor: Anchor, codes: np.ndarray, aligned: np.ndarray, rest: np.ndarray, length: np.ndarray,
    alive: np.ndarray, ranges: list[tuple[float, float]], k: int,
) -> np.ndarray:
    """Of the vectors `alive`, those that may be among the k best of a range of scores."""
    middle = np.zeros(len(alive))
    for level in range(LEVELS):
        product = anchor.times(codes[alive, level])
        middle = middle + aligned[alive, level] * product
        # What is left over is orthogonal to the last code, so only the anchor's part beside that code counts.
        beside = np.sqrt(np.maximum(anchor.length**2 - product**2, 0))
        reach = beside * rest[alive, level] + (anchor.error + ROUNDING * anchor.length) * length[alive] + ROUNDING
        low, high, keep = middle - reach, middle + reach, np.zeros(len(alive), bool)
        for least, most in ranges:
            sure = low[(low >= least) & (high <= most)]
            bar = np.partition(sure, -k)[-k] if len(sure) >= k else least
            keep |= (high >= bar) & (low <= most)
        alive, middle = alive[keep], middle[keep]
    return alive


def _encoded(vectors: DataFrame) -> DataFrame:
    """The vectors (vec_id, label, vector) with their codes."""

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes = batch["vector"].value_lengths().to_numpy()
        codes, numbers = [b""] * len(sizes), np.zeros((len(sizes), 2 * LEVELS + 1))
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            flat = batch["vector"].take(pa.array(own)).flatten().to_numpy()
            vectors = flat.reshape(len(own), size).astype(float)
            bits, aligned, rest = sign_codes(rotate(vectors))
            numbers[own] = np.hstack((aligned, rest, np.sqrt((vectors**2).sum(axis=1))[:, None]))
            for row, code in zip(own, bits, strict=True):
                codes[row] = code.tobytes()
        fields = {name: batch[name] for name in ("vec_id", "label", "vector")}
        return pa.RecordBatch.from_pydict(fields | {"codes": pa.array(codes, pa.binary()), "numbers": pa.array(list(numbers), pa.list_(pa.float64()))})

    return map_arrow(
        vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>")),
        encode,
        "vec_id long, label long, vector array<long>, codes binary, numbers array<double>",
    )


def _best_of_ranges(candidates: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The k highest scores in each range of each anchor, of equally or of differently labelled candidates.

    `anchors` has vec_id, label, vector, least and most: arrays with the ends of the ranges. Returns anchor_id,
    nth (the range, from 0), vec_id, score and rank.
    """
    sides = [candidates.count(), anchors.count()]
    blocks = [max(1, -(-n // size)) for n, size in zip(sides, (CANDIDATES, ANCHORS), strict=True)]
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = candidates.select("*", block(blocks[0]).alias("c"), every(blocks[1]).alias("q")).unionByName(
        anchors.select("*", block(blocks[1]).alias("q"), every(blocks[0]).alias("c")), allowMissingColumns=True
    )

    def search(cell: pa.Table) -> pa.Table:
        asks = cell["least"].is_valid().to_numpy()
        column = lambda table, name, width: np.concatenate(
            [np.empty(0, np.int64), *(c.flatten().to_numpy() for c in table[name].chunks)]
        ).reshape(len(table), width)
        own, others = cell.filter(pa.array(asks)), cell.filter(pa.array(~asks))
        out = []
        if len(own) and len(others):
            dims = cell["vector"].combine_chunks().value_lengths()[0].as_py()
            vectors, questions = column(others, "vector", dims), column(own, "vector", dims)
            numbers = column(others, "numbers", 2 * LEVELS + 1)
            codes = np.frombuffer(b"".join(others["codes"].to_pylist()), np.uint64).reshape(len(others), LEVELS, -1)
            ids, labels = others["vec_id"].to_numpy(), others["label"].to_numpy()
            rotated = rotate(questions.astype(float))
            asked = zip(*(own[c].to_pylist() for c in ("vec_id", "label", "least", "most")), strict=True)
            for n, (anchor_id, label, least, most) in enumerate(asked):
                alive = np.flatnonzero((labels == label) == same_label)
                alive = within_reach(
                    Anchor(rotated[n]), codes, numbers[:, :LEVELS], numbers[:, LEVELS:-1], numbers[:, -1],
                    alive[ids[alive] != anchor_id], list(zip(least, most, strict=True)), k,
                )
                score = vectors[alive] @ questions[n]
                for nth, (low, high) in enumerate(zip(least, most, strict=True)):
                    inside = np.flatnonzero((score >= low) & (score <= high))
                    best = inside[np.lexsort((ids[alive[inside]], -score[inside]))[:k]]
                    out += [(anchor_id, nth, int(ids[alive[b]]), int(score[b])) for b in best]
        columns = zip(*out, strict=True) if out else [[]] * 4
        return pa.table({name: pa.array(x, pa.int64()) for name, x in zip(("anchor_id", "nth", "vec_id", "score"), columns, strict=True)})

    found = rows.groupBy("c", "q", F.size("vector").alias("n")).applyInArrow(
        search, "anchor_id long, nth long, vec_id long, score long"
    )
    best = Window.partitionBy("anchor_id", "nth").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """For each anchor and each of its positives, the best-scored vectors of other labels that come close to it.

    Both tables have `vec_id` (long), `label` and `vector` (array of long); anchors are compared with all
    vectors but their own id. A score is the inner product; higher ones come first, then smaller ids. Positives
    are the best `positives` vectors of the anchor's label. Negatives score at most as high as the positive and
    at least `least_percent` of it, so a positive with a negative score has none. Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score. Rows with a null id, label or
    vector take no part, vectors are compared with those of equal length, other columns are ignored, and
    a repeated row counts as often as it occurs, as an anchor once.
    """
    usable = "vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL"
    coded = saved(_encoded(vectors.where(usable)), "coded-vectors")
    asking = anchors.where(usable).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>")
    ).dropDuplicates(["vec_id"])
    ends = lambda low, high: {"least": low.cast("array<long>"), "most": high.cast("array<long>")}
    any_score = ends(F.array(F.lit(-(1 << 62))), F.array(F.lit(1 << 62)))
    near = saved(_best_of_ranges(coded, asking.withColumns(any_score), True, positives), "positives")
    # Whole numbers between the given share of the positive's score and the score itself.
    least = F.expr(f"({least_percent} * score + 99 - pmod({least_percent} * score + 99, 100)) div 100")
    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", least.alias("least"), F.col("score").alias("most")))).alias("wanted")
    )
    ranged = asking.join(wanted, "vec_id").withColumns(ends(F.col("wanted.least"), F.col("wanted.most"))).drop("wanted")
    found = _best_of_ranges(coded, ranged, False, negatives)
    return found.select(
        "anchor_id", (F.col("nth") + 1).alias("nth"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    ).join(
        near.select("anchor_id", F.col("rank").alias("nth"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
        ["anchor_id", "nth"],
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
