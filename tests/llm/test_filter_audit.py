"""The filter audit against filters applied one after another."""

import random
import re
from itertools import permutations

from stakelake.llm.filter_audit import audit_filters

WORDS = re.compile("[^\x20\x09-\x0d]+")


def failures(rows):
    """Per row, the letters of the filters that it fails."""
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = WORDS.findall(text)
        found = "A" * (len(words) < 100) + "B" * (100 * len(set(words)) < 80 * len(words))
        found += "C" * (100 * len(re.findall("[A-Z]", text)) > 10 * len(text)) + "D" * bool(re.search("[#$%&*|]", text))
        out.append(found + "E" * any((t or "") == text and i < doc_id for i, t, _ in rows))
    return out


def one_by_one(rows, labels):
    """The expected rows, without the sum over all orders."""
    failed, expected = dict(zip(rows, failures(rows), strict=True)), []
    for part in {lang or "" for *_, lang in rows}:
        own = [r for r in rows if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in failed[r]]
                left = [r for r in left if f not in failed[r]]
                fails = [r for r in own if f in failed[r]]
                quality, toxic = ([labels.get(r[0], (0, 0))[k] == 1 for r in gone] for k in (0, 1))
                expected.append((
                    part, "".join(order), step, f, len(left), len(gone), len(fails) - len(gone),
                    sum(failed[r] == f for r in fails), sum(quality), sum(toxic),
                ))
    return expected


def test_audit_matches_filters_applied_in_turn(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)] + ["été", "漢字", "\x1cx"]
    rows = []
    for k in range(150):
        text = " ".join(rng.choices(words[: rng.choice([20, 403])], k=rng.choice([5, 99, 100, 160])))
        text = text.upper() if rng.random() < 0.2 else text
        rows.append((k, text + rng.choice(["", "", " #", "\n", " "]), rng.choice(["en", "de", None, ""])))
    rows += [(200 + k, rng.choice(rows)[1], rng.choice(["en", "fr"])) for k in range(60)]
    rows += [(300, None, "en"), (301, "", "de"), (302, " \t\r\n", None), (303, "\v\vone two", "en"), (304, "A" * 5000, "xx")]
    labels = {k: (rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, 320, 2)}
    found = audit_filters(
        spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, lang string, words string").repartition(4),
        spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int"),
    ).collect()
    expected = one_by_one(rows, labels)
    assert sorted(tuple(r)[:-1] for r in found) == sorted(expected)
    removed = {}
    for part, _, _, f, _, n, *_ in expected:
        removed[part, f] = removed.get((part, f), 0) + n
    assert all(r.shapley == removed[r.part, r["filter"]] for r in found)


def test_audit_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a", "en"), (None, "a", "en"), (1, "a", "en"), (1, "a", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1, 0), (1, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    row = audit_filters(docs, labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (row.kept, row.removed, row.good_lost, row.toxic_lost) == (1, 3, 1, 1)
    assert audit_filters(docs.where("false"), labels).count() == 0
