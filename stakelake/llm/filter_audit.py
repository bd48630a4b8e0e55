"""How quality filters interact: what each would remove at every place of every order.

A document fails any of five filters or passes them, so a part of the corpus is described by a
2x2x2x2x2 tensor of counts, whatever its size. Every figure of the audit is a contraction of that tensor:
along each filter's axis it takes the documents that pass, those that fail, or all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
WHITE_SPACE = " \t\n\v\f\r"
#: What a contraction takes along an axis.
PASS, FAIL, ALL = np.array([1, 0]), np.array([0, 1]), np.array([1, 1])
RESULT = (
    "part string, filter_order string, step int, filter string, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(docs: DataFrame, text: Column) -> DataFrame:
    """Add columns A to D, true where a text fails.

    A: under 100 words; B: fewer than 80 different words in 100; C: over 10 capitals A to Z in 100 characters;
    D: any of # $ % & * |. Words are what white space parts; a null text counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.split(F.btrim(text, F.lit(WHITE_SPACE)), "[ \\x09-\\x0D]+")
    letters = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return (
        docs.withColumns({"words": words, "C": 100 * letters > 10 * F.length(text), "D": text.rlike("[#$%&*|]")})
        .withColumn("n_words", F.when(F.col("words")[0] == "", 0).otherwise(F.size("words")))
        .withColumns({"A": F.col("n_words") < 100, "B": 100 * F.size(F.array_distinct("words")) < 80 * F.col("n_words")})
    )


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each part by the filters that they fail, as a table of at most 16 rows per part.

    A document fails filter E if its text also belongs to a smaller id. So of equal texts one passes; it has
    the smallest id, and documents without id come last. `first` counts those that pass E and `copies` the
    others; each is an array of all documents, those of good quality and toxic ones. `failed` has bit k set
    for the k-th filter.
    """
    text = F.coalesce("text", F.lit(""))
    slim = text_failures(docs.select("doc_id", "lang", "text"), F.col("text")).select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("content"),
        sum(F.col(f).cast("int") * (1 << k) for k, f in enumerate("ABCD")).alias("failed"),
    )
    judged = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).cast("int").alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).cast("int").alias("toxic"),
    )
    # Copies are counted before any of them meet, so a text's later group has a few rows however often it occurs.
    alike = (
        slim.join(judged, "doc_id", "left")
        .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("good", "toxic")})
        .groupBy("content", "part", "failed", "good", "toxic")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
    )
    by_id = Window.partitionBy("content").orderBy(F.asc_nulls_last("doc_id"), "part", "good", "toxic")
    first = (F.row_number().over(by_id) == 1).cast("long")
    totals = lambda n: F.array(*(F.sum(F.col(n) * c) for c in (F.lit(1), F.col("good"), F.col("toxic"))))
    return (
        alike.withColumn("one", first)
        .withColumn("rest", F.col("n") - F.col("one"))
        .groupBy("part", "failed")
        .agg(totals("one").alias("first"), totals("rest").alias("copies"))
    )


def contractions(counts: np.ndarray) -> Iterator[tuple]:
    """Each order, step and filter with its figures, from a tensor of (all, good, toxic) by pass or fail of each filter."""

    @lru_cache(maxsize=None)
    def select(passed: frozenset, failed: str = "") -> np.ndarray:
        axes = [FAIL if f == failed else PASS if f in passed else ALL for f in FILTERS]
        return np.einsum("mabcde,a,b,c,d,e->m", counts, *axes)

    orders = ["".join(order) for order in permutations(FILTERS)]
    removed = {(order, f): select(frozenset(order[:k]), f) for order in orders for k, f in enumerate(order)}
    in_all = {f: sum(int(removed[order, f][0]) for order in orders) for f in FILTERS}
    for order in orders:
        for k, f in enumerate(order):
            n, good, toxic = map(int, removed[order, f])
            kept = int(select(frozenset(order[: k + 1]))[0])
            failing, alone = int(select(frozenset(), f)[0]), int(select(frozenset(FILTERS) - {f}, f)[0])
            yield order, k + 1, f, kept, n, failing - n, alone, good, toxic, in_all[f]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The effect of each of five filters at each place of all 120 orders, for each language.

    `docs` has doc_id, text and lang, `labels` has doc_id, quality and toxic; other columns are ignored. One
    row per part (language; a null counts as an empty string), filter_order and step: kept (documents left
    after this step), removed (here), redundant (that fail this filter but went earlier), unique_fails (that
    fail no other filter), good_lost and toxic_lost (removed here, labelled good or toxic), shapley (removed by
    this filter, summed over all orders). The filters are described in `text_failures` and `count_failures`.
    Repeated rows count each; of several labels of a document one suffices; no documents give no rows.
    """

    def audit(part: pa.Table) -> pa.Table:
        counts = np.zeros((3, 32), np.int64)
        for failed, first, copies in zip(*(part[c].to_pylist() for c in ("failed", "first", "copies")), strict=True):
            counts[:, failed], counts[:, failed | 16] = first, copies
        # Bit k of a cell's number is filter k, so the last axis of the reshaped array is the first filter.
        tensor = counts.reshape(3, 2, 2, 2, 2, 2).transpose(0, 5, 4, 3, 2, 1)
        rows = [(part["part"][0].as_py(), *row) for row in contractions(tensor)]
        kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}
        fields = [field.split() for field in RESULT.split(", ")]
        return pa.table({name: pa.array(x, kinds[kind]) for (name, kind), x in zip(fields, zip(*rows, strict=True), strict=True)})

    return count_failures(docs, labels).groupBy("part").applyInArrow(audit, RESULT)
