"""Whole-document packing: the solver against brute force, and every token in its place."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from stakelake.llm import whole_packing
from stakelake.llm.bin_completion import best_fit, least_bins, pack_sizes


def counted(items, capacity):
    counts = [0] * (capacity + 1)
    for size in items:
        counts[size] += 1
    return counts


def fewest_bins(items, capacity):
    """By brute force, over all subsets: the bins of the best packing and what its last one holds."""
    best = [(0, capacity)] + [(len(items) + 1, 0)] * ((1 << len(items)) - 1)
    for done, (bins, used) in enumerate(best):
        for k, size in enumerate(items):
            if not done >> k & 1:
                more = (bins, used + size) if used + size <= capacity else (bins + 1, size)
                best[done | 1 << k] = min(best[done | 1 << k], more)
    return best[-1][0]


def test_small_packings_are_optimal():
    rng, improved = random.Random(1), 0
    cases = [([5, 4, 4, 3, 2, 2], 10)]
    for _ in range(300):
        capacity = rng.choice([10, 12, 20, 30])
        cases.append(([rng.randint(1, capacity * 2 // 3) for _ in range(rng.randint(0, 10))], capacity))
    for items, capacity in cases:
        counts = counted(items, capacity)
        packing = pack_sizes(counts, capacity, effort=10**6)
        assert all(sum(s * n for s, n in filling) <= capacity for filling, _ in packing)
        packed = [s for filling, bins in packing for s, n in filling for _ in range(n * bins)]
        assert sorted(packed) == sorted(items)
        bins = sum(n for _, n in packing)
        assert bins == fewest_bins(items, capacity) >= least_bins(np.array(counts), capacity)
        improved += bins < sum(n for _, n in best_fit(counts, capacity))
    assert improved


def test_every_token_has_its_place(spark):
    rng = random.Random(2)
    words = "the quick brown fox jumps over a lazy dog".split()
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(60)]
    texts += [texts[0], texts[0], None, "", " \n", "Été 漢字 don't x²", " ".join(rng.choices(words, k=700)), "dog " * 63]
    rows = [*enumerate(texts), (None, "no id"), (5, texts[5])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, part string")
    found = whole_packing.pack_whole_documents(docs.repartition(3), length=64).collect()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 64)):
            expected.append((str(doc_id), piece, at, ids[at : at + 64]))
    pieces = [(str(r.doc_id), r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in found]
    assert sorted(pieces) == sorted(expected)

    sequences = {}
    for r in found:
        assert r.length == len(r.ids) // 4
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 64
    counts = counted([len(ids) for *_, ids in expected], 64)
    assert len(sequences) == sum(n for _, n in pack_sizes(counts, 64))


def test_no_documents_give_no_pieces(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert whole_packing.pack_whole_documents(empty).count() == 0
