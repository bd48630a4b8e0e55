"""Exact top-k inner products by branch and bound over a columnar layout.

Vectors are compared in cells of a block of queries and a block of candidates. In a cell the
candidates lie dimension by dimension. For each query, products are summed a few dimensions at a
time. By Cauchy-Schwarz, what the other dimensions can still add is at most the product of the
rests' lengths; candidates that can no longer reach the k-th best are dropped, and the survivors
are moved together before the next dimensions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of each side in a cell, and dimensions summed before candidates are dropped.
CANDIDATES, QUERIES, DIMENSIONS = 4096, 4096, 16


def top_of_cell(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Per query: its number, the ids of its k best candidates other than itself, their scores."""
    columns = np.ascontiguousarray(vectors.T)
    steps = range(0, len(columns), DIMENSIONS)
    # Length of what each vector still holds from each step on, rounded up.
    rest = lambda m: [np.sqrt((m[at:].astype(float) ** 2).sum(axis=0)) * (1 + 1e-12) for at in [*steps[1:], len(m)]]
    rest_of_all, rest_of_query, out = rest(columns), rest(queries.T), []
    for n, query in enumerate(queries):
        alive = np.flatnonzero(ids != query_ids[n])
        score = np.zeros(len(alive), np.int64)
        for step, at in enumerate(steps):
            block = columns[at : at + DIMENSIONS]
            block = block[:, alive] if len(alive) < len(ids) else block
            score = score + query[at : at + DIMENSIONS] @ block
            if len(alive) > k:
                reach = rest_of_all[step][alive] * rest_of_query[step][n] + 1e-3
                least = np.partition(score - reach, -k)[-k]
                keep = score + reach >= least
                alive, score = alive[keep], score[keep]
        best = np.lexsort((ids[alive], -score))[:k]
        out.append((n, ids[alive[best]], score[best]))
    return out


def quantize(vectors: DataFrame, id_col: str, vector_col: str, scale: int, *others: str) -> DataFrame:
    """Ids, other columns and vectors of floor(scale * x); vectors that are null or hold nulls, NaN or infinities go."""
    usable = F.forall(
        vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x)
    )
    return vectors.where(F.col(id_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("vec_id"),
        *others,
        F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("vector"),
    )


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k highest inner products of each query with the candidates, without the query's own id.

    Both sides have `vec_id` (long) and `vector` (array of long). Returns query_id, rank (from 1),
    vec_id and score; equal scores go to the smaller id. Vectors are compared with those of equal
    length. A query with fewer than k candidates gets them all.
    """
    sides = [candidates.count(), queries.count()]
    blocks = [max(1, -(-n // size)) for n, size in zip(sides, (CANDIDATES, QUERIES), strict=True)]
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = (
        candidates.select("vec_id", "vector", F.lit(False).alias("asks"), block(blocks[0]).alias("c"))
        .select("*", every(blocks[1]).alias("q"))
        .unionByName(
            queries.select("vec_id", "vector", F.lit(True).alias("asks"), block(blocks[1]).alias("q")).select(
                "*", every(blocks[0]).alias("c")
            )
        )
    )

    def search(cell: pa.Table) -> pa.Table:
        ids, asks = cell["vec_id"].to_numpy(), cell["asks"].to_numpy()
        flat = np.concatenate([c.flatten().to_numpy() for c in cell["vector"].chunks])
        vectors = flat.reshape(len(ids), -1)
        found = top_of_cell(vectors[asks], ids[asks], vectors[~asks], ids[~asks], k)
        sizes = [len(best) for _, best, _ in found]
        join = lambda parts: np.concatenate([np.empty(0, np.int64), *parts])
        return pa.table(
            {
                "query_id": np.repeat(ids[asks], sizes),
                "vec_id": join(best for _, best, _ in found),
                "score": join(score for *_, score in found),
            }
        )

    found = rows.groupBy("c", "q", F.size("vector").alias("n")).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
