"""Hard-negative mining against scores of all pairs."""

import numpy as np
import pytest

from stakelake.llm import hard_negatives
from stakelake.llm.hard_negatives import LEVELS, Anchor, mine_hard_negatives, rotate, sign_codes, within_reach

VECTORS = "vec_id long, label int, vector array<long>"


def by_brute_force(rows, anchors, k=5):
    out = []
    for anchor_id, label, vector in anchors:
        scores = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != anchor_id and len(v) == len(vector))
        for minus, positive_id, _ in [s for s in scores if s[2] == label][:k]:
            fitting = [(i, -s) for s, i, other in scores if other != label and 80 * -minus <= 100 * -s <= 100 * -minus]
            out += [(anchor_id, positive_id, rank, i, -minus, s) for rank, (i, s) in enumerate(fitting[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("dims", [1, 20, 64, 100])
def test_negatives_match_all_pairs(spark, monkeypatch, dims):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 150)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 9)
    rng = np.random.default_rng(dims)
    centres = rng.normal(size=(5, dims)) * 60
    rows = [(k, int(rng.integers(4)), np.floor(centres[k % 5] + rng.normal(size=dims) * 50).astype(int).tolist()) for k in range(400)]
    rows += [(500 + k, k % 4, rows[7][2]) for k in range(12)]  # ties
    rows += [(600, 1, [0] * dims), (601, 2, [0] * dims), (602, 1, [3]), (603, 2, [3]), (604, 1, [4])]
    unusable = [(None, 1, [1] * dims), (700, None, [1] * dims), (701, 1, None)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows + unusable], VECTORS + ", rank int").repartition(3)
    found = mine_hard_negatives(vectors, vectors.where("vec_id % 20 = 0 OR vec_id > 600"))
    chosen = [r for r in rows if r[0] % 20 == 0 or r[0] > 600]
    assert sorted(map(tuple, found.collect())) == by_brute_force(rows, chosen)


def test_intervals_hold_and_drop_most_vectors():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(5000, 64)) * 32)
    rotated = rotate(vectors)
    codes, aligned, rest = sign_codes(rotated)
    length = np.sqrt((vectors**2).sum(axis=1))
    for n in range(20):
        scores = vectors @ vectors[n]
        best = np.sort(scores)[-6]
        for ranges in ([(-np.inf, np.inf)], [(0.8 * best, best)]):
            left = within_reach(Anchor(rotated[n]), codes, aligned, rest, length, np.arange(5000), ranges, 5)
            wanted = [i for i in np.argsort(-scores, kind="stable") if ranges[0][0] <= scores[i] <= ranges[0][1]][:5]
            assert set(wanted) <= set(left) and len(left) < 1000
    assert rest.shape == (5000, LEVELS)


def test_no_vectors_give_no_negatives(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert mine_hard_negatives(empty, empty).count() == 0
