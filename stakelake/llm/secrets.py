"""Secrets in documents: pattern candidates, with false positives removed by a random forest.

Patterns find long values with digits and values assigned to credential names. The forest judges
each by its length, its character transitions, how much of it dictionary words cover, whether it
is part of a path, and the words before it. It is trained on labelled findings.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelake.llm.common import map_arrow
from stakelake.llm.forest import RandomForest
from stakelake.llm.secret_examples import WORDS, labelled_findings

_NAME = r"(?:pass(?:word|wd|phrase)|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credential)"
#: Long runs with a digit; values that a credential name introduces; whole private keys.
_LONG = r"[A-Za-z0-9+/_\-]*[0-9][A-Za-z0-9+/_\-]*={0,2}"
_ASSIGNED = rf"(?i:{_NAME}s?[\"']?\s{{0,3}}[:=]\s{{0,3}}[\"']?)(?P<assigned>[^\s\"'<>,;]{{8,}})"
_BLOCK = r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\s\S]*?-----END [A-Z ]*PRIVATE KEY-----"
_CANDIDATE = re.compile(rf"(?P<block>{_BLOCK})|{_ASSIGNED}|(?<![A-Za-z0-9+/_\-])(?P<long>(?=[A-Za-z0-9+/_\-]{{16}}){_LONG})")
#: Found in every text with a candidate, by a matcher whose time does not depend on the text.
_HINT = rf"[A-Za-z0-9+/_\-]{{16}}|(?i:{_NAME})"
_BEFORE = 48
_NAMED = re.compile(rf"(?i){_NAME}|auth|\bkey\b")
_BENIGN = re.compile(r"(?i)commit|sha-?\d|md5|checksum|digest|revision|etag|uuid|\bid\b|version|build|isbn|order|file|path|url|image|class|function|icon")
_KNOWN_FORM = re.compile(r"(?:A[KS]IA[A-Z0-9]{16}|gh[opsu]_|sk-|xox[abp]-|glpat-|npm_|eyJ)")
_DICTIONARY = re.compile("|".join(sorted((w for w in WORDS if len(w) > 3), key=len, reverse=True)))
_KINDS = np.full(256, 3)
for _k, _letters in enumerate((range(48, 58), range(65, 91), range(97, 123))):
    _KINDS[list(_letters)] = _k


class SecretClassifier:
    """Tells secrets from other values, after training on (text before, value, is a secret)."""

    def __init__(self, findings: list[tuple[str, str, bool]], seed: int = 0):
        # How much likelier a pair of neighbouring characters is in ordinary values than in secrets.
        pairs = np.ones((2, 128 * 128))
        for _, value, is_secret in findings:
            np.add.at(pairs[int(is_secret)], self._pairs(value), 1)
        self.ordinary = np.log(pairs[0] / pairs[0].sum()) - np.log(pairs[1] / pairs[1].sum())
        x = np.array([self.features(before, value) for before, value, _ in findings])
        self.forest = RandomForest(x, np.array([s for *_, s in findings]), seed=seed)

    @staticmethod
    def _pairs(value: str) -> np.ndarray:
        codes = np.frombuffer(value.encode("ascii", "replace"), np.uint8).astype(np.int64)
        return codes[:-1] * 128 + codes[1:]

    def features(self, before: str, value: str) -> list[float]:
        n = len(value)
        kinds = _KINDS[np.frombuffer(value.encode("ascii", "replace"), np.uint8)]
        pairs, near = self._pairs(value), before[-_BEFORE:]
        return [
            n,
            len(set(value)) / n,
            *(np.bincount(kinds, minlength=4)[:3] / n),
            np.count_nonzero(np.diff(kinds)) / n,
            self.ordinary[pairs].mean() if len(pairs) else 0.0,
            sum(map(len, _DICTIONARY.findall(value.lower()))) / n,
            value.count("/") / n + (near[-1:] in ("/", ".", "\\")),
            bool(_NAMED.search(near)),
            bool(_BENIGN.search(near)),
            bool(_KNOWN_FORM.match(value)),
            near.rstrip("\"' ")[-1:] in ("=", ":"),
        ]


def _candidates(text: str) -> list[tuple[int, int, str]]:
    """(start, end, rule) of each candidate, in order, none overlapping."""
    return [(*m.span(m.lastgroup), m.lastgroup) for m in _CANDIDATE.finditer(text)]


def _found(column: pa.Array, model: SecretClassifier, least: float) -> list[list[tuple[int, int, str, float]]]:
    """Per text: (start, end, rule, score) of each secret."""
    hint = pc.fill_null(pc.match_substring_regex(column, _HINT), False).to_pylist()
    out: list[list] = [[] for _ in hint]
    at, rows = [], []
    for k in (k for k, h in enumerate(hint) if h):
        text = column[k].as_py()
        for start, end, rule in _candidates(text):
            at.append((k, start, end, rule))
            rows.append(model.features(text[max(0, start - _BEFORE) : start], text[start:end]))
    if rows:
        for (k, start, end, rule), score in zip(at, model.forest.predict(np.array(rows, float)), strict=True):
            score = 1.0 if rule == "block" else float(score)
            if score >= least:
                out[k].append((start, end, rule, score))
    return out


def find_secrets(
    docs: DataFrame,
    findings: list[tuple[str, str, bool]] | None = None,
    min_score: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per secret: document id, start and length in characters, rule, score, value's SHA-256.

    `findings` are labelled examples to train on, by default made-up ones. Null and empty texts
    hold no secrets, repeated rows each give theirs, and other columns are ignored.
    """
    model = SecretClassifier(findings or labelled_findings())

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = _found(batch.column(1), model, min_score)
        rows = [
            [{"start": s, "length": e - s, "rule": r, "score": p} for s, e, r, p in own] for own in found
        ]
        texts = [t if own else None for t, own in zip(batch.column(1), found, strict=True)]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([t and t.as_py() for t in texts], pa.string()), pa.array(rows, kind)],
            [id_col, "text", "found"],
        )

    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("rule", pa.string()), ("score", pa.float64())]))
    id_type = docs.schema[id_col].dataType.simpleString()
    struct = "struct<start: bigint, length: bigint, rule: string, score: double>"
    return (
        map_arrow(docs.select(id_col, text_col), step, f"`{id_col}` {id_type}, text string, found array<{struct}>")
        .select(id_col, "text", F.explode("found").alias("f"))
        .select(id_col, "f.*", F.sha2(F.expr("substring(text, CAST(f.start + 1 AS INT), CAST(f.length AS INT))"), 256).alias("value_sha256"))
    )


def redact_secrets(
    docs: DataFrame,
    findings: list[tuple[str, str, bool]] | None = None,
    min_score: float = 0.5,
    text_col: str = "text",
    mark: str = "[secret]",
) -> DataFrame:
    """The same rows and columns, with each secret in the text replaced by `mark`."""
    model = SecretClassifier(findings or labelled_findings())

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        at = batch.schema.get_field_index(text_col)
        column = batch.column(at)
        found = _found(column, model, min_score)
        if not any(found):
            return batch
        texts = column.to_pylist()
        for k, own in enumerate(found):
            for start, end, *_ in reversed(own):
                texts[k] = texts[k][:start] + mark + texts[k][end:]
        return batch.set_column(at, batch.schema.field(at), pa.array(texts, column.type))

    return map_arrow(docs, step, docs.schema)
