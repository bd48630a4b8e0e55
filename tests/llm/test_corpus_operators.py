"""The corpus operators against brute force on small made-up rows, odd ones included."""

import gzip
import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from stakelake.llm import common, decontamination, html_text, language, packing, queries, secrets, sharding, simhash, substrings, topk, warc
from stakelake.llm.fm_index import FMIndex
from stakelake.llm.html_examples import labelled_pages
from stakelake.llm.secret_examples import labelled_findings

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
VOCAB = "ba be bi bo da de di do fa fe fi fo ga ge gi go la le li lo".split()


def prose(rng, n):
    return " ".join("".join(rng.choices(VOCAB, k=rng.randint(1, 3))) for _ in range(n))


def corpus(seed=1):
    """Random texts, copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.randint(1, 300)) for _ in range(40)]
    passage = prose(rng, 60)
    texts += [f"{prose(rng, 30)} {passage}\n{prose(rng, 20)}" for _ in range(6)]
    texts += [texts[0], texts[0], texts[1] + " extra", "la " * 90, None, "", "  \n\t ", "!?", "Été 漢字 don't x²", prose(rng, 6000)]
    return [(i, t, "xx", None, None) for i, t in enumerate(texts)] + [(3, texts[3], "xx", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).repartition(3).cache()


def test_packing_places_every_token_once(spark, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack_documents(docs, length=256, open_windows=4).collect()
    texts, copies = {r[0]: r[1] or "" for r in corpus()}, Counter(r[0] for r in corpus())
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
        assert len(r.ids) == 4 * r.length
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        total = sum(n for _, n in own)
        assert total == 256 or total < 256 and total & (total - 1) == 0
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4").tobytes()
        joined = b"".join(x for _, x in sorted(pieces[doc_id]))
        assert len(joined) == len(ids) * copies[doc_id] and (copies[doc_id] > 1 or joined == ids)
    assert packing.pack_documents(docs.where("false")).count() == 0


def without_repeats(rows, window):
    """By brute force: id, words, removed words and kept text of each row."""
    words = [(r[0], (r[1] or "").encode().split()) for r in rows]
    seen = Counter(tuple(w[k : k + window]) for _, w in words for k in range(len(w) - window + 1))
    expected = []
    for doc_id, w in words:
        gone = [any(seen[tuple(w[k : k + window])] > 1 for k in range(max(0, i - window + 1), min(i, len(w) - window) + 1)) for i in range(len(w))]
        expected.append((doc_id, len(w), sum(gone), b" ".join(x for x, g in zip(w, gone, strict=True) if not g).decode()))
    return sorted(expected)


def test_repeated_sequences_match_brute_force(docs):
    found = substrings.remove_repeated_sequences(docs, 12).collect()
    assert sorted(map(tuple, found)) == without_repeats(corpus(), 12)


def test_crowded_line_keeps_its_clean_neighbours(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SHARED", 3)
    rng = random.Random(5)
    line, long = prose(rng, 17), prose(rng, 40)
    texts = [f"{prose(rng, 25)} {line} {prose(rng, 25)}" for _ in range(30)]
    texts += [f"{prose(rng, 9)} {long} {prose(rng, 9)}" for _ in range(20)] + [texts[0], f"{texts[1]} {texts[1]}"]
    rows = [(i, t, "xx", None, None) for i, t in enumerate(texts)]
    found = substrings.remove_repeated_sequences(spark.createDataFrame(rows, DOCS), 20).collect()
    assert sorted(map(tuple, found)) == without_repeats(rows, 20)


def test_crowded_stretches_are_not_multiplied(spark):
    line = list(range(16))
    rows = [(1, i, 1, [100 + i, *line, 200 + i % 2]) for i in range(50)]
    texts = spark.createDataFrame(rows, "key long, content long, weight long, words array<long>")
    dealt = substrings._deal(texts.limit(0), texts, 17).collect()
    assert Counter(r.weight for r in dealt) == {1: 50, 25: 2}
    assert len({r.shard for r in dealt}) == 52


def test_words_longer_than_a_slice_count_once(spark, monkeypatch):
    long = "漢字" * 200_000  # 1.2 MB without white space
    texts = [f"{prose(random.Random(8), 30)} {long} {prose(random.Random(9), 40)}"] * 2
    rows = [(i, t, "xx", None, None) for i, t in enumerate([*texts, f"{long} clean"])]
    found = substrings.remove_repeated_sequences(spark.createDataFrame(rows, DOCS), 35).collect()
    assert sorted(map(tuple, found)) == without_repeats(rows, 35)

    samples = [b"a bc defghijklmnopqrstuvwxyz  12345678 123456789 x", b"abcdefgh", b"abcdefgh ", b" abcdefghijklmnop q", b"a" * 17]
    whole = [common.word_hashes(s, substrings.SYMBOLS).tolist() for s in samples]
    monkeypatch.setattr(common, "_tables", {})
    monkeypatch.setattr(common, "SLICE_BYTES", 8)
    assert [common.word_hashes(s, substrings.SYMBOLS).tolist() for s in samples] == whole
    assert [len(w) for w in whole] == [len(s.split()) for s in samples]


def test_fm_index_counts_patterns():
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, 4, n).astype(np.int64) for n in (50, 1, 80, 20)]
    index = FMIndex(np.concatenate(texts), np.array([len(t) for t in texts]), 8)
    stream = rng.integers(0, 5, 300)
    length, times = index.matches(stream, np.arange(301), 8)
    held = lambda p: sum((t[k : k + len(p)] == p).all() for t in texts for k in range(len(t) - len(p) + 1))
    for end in range(1, 301):
        n = length[end]
        assert n == 0 or held(stream[end - n : end]) == times[end]
        assert n == 8 or n == end or held(stream[end - n - 1 : end]) == 0
    weighted = FMIndex(np.array([1, 2, 3, 2, 3, 2, 3]), np.array([3, 4]), 2, np.array([5, 1]))
    assert [x.tolist() for x in weighted.matches(np.array([2, 3, 1, 2]), np.array([2, 4]), 2)] == [[2, 2], [7, 5]]


def test_neighbouring_windows_share_their_search(monkeypatch):
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 9, n) for n in (400, 8, 9, 30)]
    texts += [texts[0][100:200], np.full(50, 3)]
    flat, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
    weights, starts = np.arange(1, 7), np.cumsum(sizes) - sizes
    at = np.concatenate([s + np.arange(n - 7) for s, n in zip(starts, sizes, strict=True)])
    steps, follow = [], FMIndex._follow
    index = FMIndex(flat, sizes, 8, weights)
    monkeypatch.setattr(FMIndex, "_follow", lambda self, codes, low: steps.append(len(codes)) or follow(self, codes, low))
    length, times = index.matches(flat, at + 8, 8)
    window, weight = np.lib.stride_tricks.sliding_window_view(flat, 8)[at], np.repeat(weights, sizes - 7)
    assert (length == 8).all() and times.tolist() == [weight[(window == w).all(1)].sum() for w in window]
    assert sum(steps) < 2 * 3 * len(at)  # searched each on its own, they take two positions times 8 words


def test_near_duplicates_match_brute_force(docs):
    def by_hand(text):
        words = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
        grams = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r[0]: by_hand(r[1]) for r in corpus()}
    groups = {i: i for i in prints}
    for _ in prints:
        for a, x in prints.items():
            groups[a] = min(groups[b] for b, y in prints.items() if (x ^ y).bit_count() <= 4)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(corpus())
    assert {(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found} == {(i, prints[i], groups[i]) for i in prints}


@pytest.mark.parametrize("max_bits", [2, 4, 6])
def test_anchors_find_every_link(max_bits):
    rng = random.Random(max_bits)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values):
        for _ in range(6):
            v ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, max_bits)))
            values.add(v)
    prints = np.array(sorted(values), np.uint64)
    anchor, which, home = simhash.anchors(prints, max_bits)
    order = np.argsort(anchor, kind="stable")
    links = simhash._links(anchor[order], prints[which[order]], home[order], max_bits)
    at = {int(p): k for k, p in enumerate(prints)}
    groups = simhash._Groups(len(prints))
    groups.join(*np.array([[at[int(a)], at[int(b)]] for a, b in links]).T)
    for i, p in enumerate(prints):
        for j in np.flatnonzero(np.bitwise_count(prints ^ p) <= max_bits):
            assert groups.root(i) == groups.root(j)


def test_crowded_anchors(monkeypatch):
    rng = np.random.default_rng(5)
    shared = np.uint64((1 << 22) - 1)  # all fingerprints agree in these bits, so they share an anchor
    loners = rng.integers(0, 1 << 63, 6000, np.uint64) | shared
    flips = np.array([sum(1 << int(b) for b in rng.choice(np.arange(22, 64), n, False)) for n in rng.integers(1, 5, 900)], np.uint64)
    copies = np.concatenate((loners[:300] ^ flips[:300], loners[300] ^ flips[300:]))
    prints = np.unique(np.concatenate((loners, copies)))
    compared, near = [], simhash._near
    monkeypatch.setattr(simhash, "_near", lambda a, b, bits: compared.append(len(a)) or near(a, b, bits))
    links = simhash._links(np.zeros(len(prints), np.int64), prints, np.ones(len(prints), bool), 4)
    assert sum(compared) < 100 * len(prints)
    assert near(links[:, 0], links[:, 1], 4).all()
    groups = simhash._Groups(len(prints))
    groups.join(*np.searchsorted(prints, links.T))
    for i, p in enumerate(prints):
        assert {groups.root(j) for j in np.flatnonzero(near(prints, p, 4))} == {groups.root(i)}


def test_phrases_match_a_plain_parse():
    # Made-up samples and texts; the last text is longer than a piece.
    samples = (("aa", b"the cat sat on the mat"), ("bb", "élan vital et le chat".encode()))
    texts = ["The cat!", "le chat sat", "x", "Élan 12 the mat", "on the chat " * 50_000]

    def plain_parse(text, sample):
        ended, phrase = 0, b""
        for symbol in (text[k : k + 1] for k in range(len(text))):
            if phrase + symbol in sample:
                phrase += symbol
            else:
                ended, phrase = ended + 1, symbol if symbol in sample else b""
        return ended

    found = language.phrases(texts, samples)
    for text, row in zip(texts[:4], found, strict=False):
        plain = language._plain(text)
        assert [round(x * len(plain)) for x in row] == [plain_parse(plain, sample) for _, sample in samples]
    assert np.allclose(found[4], language.phrases([texts[4][:120_000]], samples)[0], rtol=0.01)


def test_benchmark_items_match_brute_force(spark, docs):
    texts = [r[1] for r in corpus()]
    words = texts[5].split()
    items = [" ".join(words[3:40]), " ".join(words[3:30] + ["zz"] * 3), " ".join(words[:10] + ["zz"] * 30), "don't x", None, "", "...", texts[40]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(docs, benchmark).collect()}
    expected = set()
    for item_id, item in enumerate(items):
        own = decontamination._words((item or "").lower().encode())
        shingles = decontamination._shingles(own, min(5, len(own))) if own else set()
        for r in corpus():
            there = decontamination._shingles(decontamination._words((r[1] or "").lower().encode()), min(5, len(own)) or 1)
            if shingles and len(shingles & there) >= 0.8 * len(shingles):
                expected.add((r[0], item_id))
    assert found == expected and (5, 0) in found and (5, 2) not in found


def test_languages_of_held_out_text(spark):
    # Made-up languages: each has its own syllables.
    rng = random.Random(2)
    syllables = {"aa": "ka ki ku ta ti tu".split(), "bb": "ost erd ung ich ein".split(), "cc": "ção lhe nha ora".split()}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    rows = [(i, text(lang, 40), lang) for i, lang in enumerate(list(syllables) * 20)]
    samples = language.labelled_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    held_out = [(i, text(lang, 12), lang) for i, lang in enumerate(list(syllables) * 10)]
    odd = [(90, None, "und"), (91, "", "und"), (92, "12 !?", "und")]
    found = language.identify_language(spark.createDataFrame(held_out + odd, "doc_id long, text string, lang string"), samples).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.lang_score <= 1 for r in found) and len(found) == 33


def test_secrets_are_found_and_redacted(spark):
    # Made-up credentials.
    key, token = "AKIA" + "Q7ZK2M9X4T1B8C6D", hashlib.sha1(b"made up").hexdigest()
    texts = [f'say token = "{token}" and {key}.', f"commit {token} fixed it", "see docs/archive/2024/report-12.html now", None, ""]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    found = {(r.doc_id, r.value_sha256) for r in secrets.find_secrets(rows).collect()}
    assert found == {(0, hashlib.sha256(v.encode()).hexdigest()) for v in (key, token)}
    assert [r.text for r in secrets.redact_secrets(rows).orderBy("doc_id").collect()] == [
        'say token = "[secret]" and [secret].', *texts[1:]
    ]
    model = secrets.SecretClassifier(labelled_findings())
    held_out = labelled_findings(600, seed=11)
    right = model.forest.predict(np.array([model.features(b, v) for b, v, _ in held_out])) >= 0.5
    assert np.mean(right == [s for *_, s in held_out]) > 0.97


def test_main_text_of_held_out_pages(spark):
    model, right, total = html_text.ContentModel(labelled_pages()), 0, 0
    for html in labelled_pages(80, seed=21):
        tree = html_text.PageTree(html)
        for text, label, p in zip(tree.texts, tree.labels, model.marginals(tree), strict=True):
            if text:
                right, total = right + ((p >= 0.5) == label), total + 1
    assert right / total > 0.98
    page = "<body><nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two.<br>Three, <b>four.<p>Five</article><footer>&copy; us"
    rows = spark.createDataFrame([(1, page, "u"), (2, None, "u"), (3, "", None)], "page_id long, html string, url string")
    assert [r.text for r in html_text.extract_main_text(rows).orderBy("page_id").collect()] == ["A & B\n\nOne two. Three, four.\n\nFive", "", ""]


def test_open_heads_and_self_closed_drawings_hide_no_text():
    texts = lambda html: [t for t in html_text.PageTree(html).texts if t]
    for start in ("<head><title>T</title><body>", "<head><title>T</title>", "<head><meta charset=utf-8><noscript>n<body>", "<head><head><style>s</style></head>", "<head><noscript>n</head>"):
        assert texts(f"<html>{start}<p>One two.</p><div>Three</div>") == ["One two.", "Three"]
    assert texts("<head><title>T</title>Plain text") == ["Plain text"]
    assert texts("<head><template><body><p>no</template></head><p>yes") == ["yes"]
    for drawing in ("<svg/>", '<svg width="1" />', "<math/>", "<svg><svg/><text>no</text></svg>"):
        assert texts(f"<body><p>One</p>{drawing}<p>Two</p>") == ["One", "Two"]
        assert texts(f"<head>{drawing}<p>Two</p>") == ["Two"]


def test_archives_round_trip_and_salvage(spark, scratch_dir):
    payloads = [b"x" * 500, b"", "é WARC/1.1\r\n\r\n".encode(), bytes(range(256))]
    rows = [(f"urn:x:{i}", "http://a/ b", p, hashlib.sha256(p).hexdigest(), "urn:x:0" if i == 9 else None) for i, p in enumerate(payloads)]
    frame = spark.createDataFrame(rows, "record_id string, uri string, payload binary, payload_digest string, refers_to string")
    warc.write_warc(frame.coalesce(1), f"{scratch_dir}/archive")
    found = warc.read_warc(spark, f"{scratch_dir}/archive").collect()
    assert {(r.kind, r.record_id, bytes(r.payload)) for r in found} == {("record", i, p) for i, _, p, *_ in rows}
    plain = [warc.record(i, u, p, d, "2000-01-01T00:00:00Z", r) for i, u, p, d, r in rows]
    damaged = plain[0][:-40] + b"".join(plain[1:3]) + b"junk" + plain[3]  # cut short, then junk
    kinds = [(r["kind"], r.get("record_id")) for r in warc.salvage(damaged)]
    assert kinds == [("gap", None), ("record", "urn:x:1"), ("record", "urn:x:2"), ("gap", None), ("record", "urn:x:3")]
    zipped = [zlib.compress(p, wbits=31) for p in plain]
    broken = zipped[0] + zipped[1][:-6] + b"??????" + zipped[2]
    assert [r["kind"] for r in warc.salvage(broken)] == ["record", "gap", "record"]


def test_records_around_damage_in_one_member_are_kept():
    plain = [warc.record(f"urn:{i}", "u", b"payload %d" % i, "", "2000-01-01T00:00:00Z", None) for i in range(4)]
    whole = gzip.compress(b"".join(plain).replace(b"payload 1", b"damaged 1"))  # deliberately damaged for the test
    found = list(warc.salvage(whole + gzip.compress(plain[0])))
    assert [r.get("record_id") for r in found] == ["urn:0", None, "urn:2", "urn:3", "urn:0"]
    start = len(plain[0])
    assert found[1] == {
        "kind": "gap", "offset": 0, "length": len(whole),
        "reason": f"block digest differs, in unpacked bytes {start} to {start + len(plain[1])}",
    }


def test_shards_are_even_and_random(spark):
    rows = spark.range(1000).selectExpr("id", "NULL AS shard", "1 AS same").repartition(7)
    found = sharding.shuffle_into_shards(rows, 8, seed=5).collect()
    assert sorted(r.id for r in found) == list(range(1000))
    for shard in range(8):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(125))
    assert abs(np.corrcoef([r.id for r in found], [r.shard * 125 + r.slot for r in found])[0, 1]) < 0.15
    assert sharding.shuffle_into_shards(rows.where("false"), 8).count() == 0
    rng = np.random.default_rng(1)
    draws = [sharding.hypergeometric(rng, 6, 5, 4) for _ in range(4000)]
    assert abs(np.mean(draws) - 4 * 6 / 11) < 0.06 and set(draws) == {0, 1, 2, 3, 4}


def test_shards_hold_whole_documents(spark, docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    places = queries.sharded_documents(spark, scratch_dir)
    shards = spark.read.parquet(*places.inputFiles())
    assert Counter(map(tuple, shards.select(docs.columns).collect())) == Counter(map(tuple, docs.collect()))
    listed = Counter((r.doc_id, r.size, r.text_crc32, r.shard, r.slot) for r in places.collect())
    text = lambda r: (r.text or "").encode()
    assert listed == Counter((r.doc_id, len(text(r)) + 1, zlib.crc32(text(r)), r.shard, r.slot) for r in shards.collect())


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(400, 40)), 2)
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 40), (902, [float("nan")] * 40), (903, [float("inf")] * 40)]
    frame = topk.quantize(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v", 256)
    found = topk.top_k(frame, frame.where("vec_id % 50 = 0"), 5).collect()
    whole = np.floor(256 * vectors).astype(int)
    expected = set()
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected
