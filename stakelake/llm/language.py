"""Language identification by cross-parsing entropy.

For each language, a suffix automaton holds all substrings of some labelled text. A document is
parsed by each automaton into phrases, each the longest match from where the last one ended. Text
of the automaton's own language has long matches, so it needs few phrases; the language needing
the fewest per character wins.

The automata are dense tables of (state, symbol), and many stretches of text are parsed at once,
one symbol of each per step. A phrase ends at the latest after `STRETCH` symbols.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelake.llm.common import map_arrow

UNKNOWN = "und"
STRETCH = 128
#: Stretches parsed at once.
AT_ONCE = 1 << 14
#: Characters of a text that are prepared at once, so that long texts need little memory.
PIECE = 1 << 18
SPACE, PAD, STRANGE = 0, 1, 2
_GAPS = re.compile(rb"[\x00-\x40\x5b-\x60\x7b-\x7f]+")


def _plain(text: str) -> bytes:
    """Lower case, every run of ASCII characters other than letters one space."""
    return _GAPS.sub(b" ", text.lower().encode("utf-8", "replace"))


def _automaton(text: bytes) -> list[dict[int, int]]:
    """The transitions of the suffix automaton of a text, by state; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            to = moves[at][symbol]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = copy
                while at >= 0 and moves[at].get(symbol) == to:
                    moves[at][symbol] = copy
                    at = link[at]
        last = new
    return moves


@lru_cache(maxsize=1)
def _tables(samples: tuple[tuple[str, bytes], ...]) -> tuple[np.ndarray, int, list[np.ndarray]]:
    """Symbol of each byte, number of symbols, and each language's table.

    An entry is the next state, or, where the match ends, -1 minus the state after the first
    symbol of the next phrase.
    """
    seen = sorted({b for _, text in samples for b in text} - {32})
    symbols = np.full(256, STRANGE, np.int32)
    symbols[0] = PAD  # no plain text holds it
    symbols[32] = SPACE
    symbols[seen] = np.arange(3, 3 + len(seen))
    width, tables = 3 + len(seen), []
    for _, text in samples:
        moves = _automaton(text)
        table = np.full((len(moves), width), -1, np.int32)
        for symbol, to in moves[0].items():
            table[:, symbols[symbol]] = -1 - to
        for state, out in enumerate(moves):
            for symbol, to in out.items():
                table[state, symbols[symbol]] = to
        table[:, PAD] = np.arange(len(moves))
        tables.append(table.ravel())
    return symbols, width, tables


def _stretches(texts: list[str]) -> Iterator[tuple[int, int, bytes]]:
    """The texts piece by piece: number of the text, symbols, and these padded to whole stretches."""
    for k, text in enumerate(texts):
        for at in range(0, len(text), PIECE):
            plain = _plain(text[at : at + PIECE])
            yield k, len(plain), plain.ljust(-(-len(plain) // STRETCH) * STRETCH, b"\0")


def phrases(texts: list[str], samples: tuple[tuple[str, bytes], ...]) -> np.ndarray:
    """Phrases per symbol that each text (a row) needs in each sample's language (a column)."""
    symbols, width, tables = _tables(samples)
    counts, sizes = np.zeros((len(texts), len(tables))), np.zeros(len(texts))
    held: list[bytes] = []
    owners: list[np.ndarray] = []

    def parse() -> None:
        grid = symbols[np.frombuffer(b"".join(held), np.uint8)].reshape(-1, STRETCH)
        owner = np.concatenate(owners)
        for at in range(0, len(grid), AT_ONCE):
            columns = np.ascontiguousarray(grid[at : at + AT_ONCE].T)
            for k, table in enumerate(tables):
                state = np.zeros(columns.shape[1], np.int32)
                ended = np.zeros(columns.shape[1], np.int32)
                for column in columns:
                    state *= width
                    state += column
                    state = table.take(state)
                    over = state >> 31  # -1 where a match ended
                    ended -= over
                    state ^= over
                counts[:, k] += np.bincount(owner[at : at + AT_ONCE], ended, len(texts))
        held.clear()
        owners.clear()

    waiting = 0
    for k, size, padded in _stretches(texts):
        sizes[k] += size
        held.append(padded)
        owners.append(np.full(len(padded) // STRETCH, k))
        waiting += len(padded)
        if waiting >= AT_ONCE * STRETCH:
            parse()
            waiting = 0
    if held:
        parse()
    return counts / np.maximum(sizes, 1)[:, None]


def labelled_samples(
    docs: DataFrame, id_col="doc_id", text_col="text", lang_col="lang", docs_per_lang=150, chars_per_lang=40_000
) -> tuple[tuple[str, bytes], ...]:
    """Labelled text per language: a bounded sample, spread over `docs_per_lang` random documents.

    The model is fitted on this alone. Rows without text or language are passed over.
    """
    order = Window.partitionBy(lang_col).orderBy(F.xxhash64(id_col), id_col)
    known = docs.where(F.col(text_col).rlike(r"\p{L}") & F.col(lang_col).isNotNull())
    picked = known.select(lang_col, id_col).withColumn("_n", F.row_number().over(order)).where(
        F.col("_n") <= docs_per_lang
    )
    ids = [row[0] for row in picked.select(id_col).distinct().collect()]
    share = chars_per_lang // docs_per_lang
    rows = known.where(F.col(id_col).isin(ids)).select(lang_col, id_col, F.left(text_col, F.lit(4 * share)).alias("t"))
    texts: dict[str, list[bytes]] = {}
    for lang, _, text in sorted(rows.collect()):
        texts.setdefault(lang, []).append(_plain(text)[:share])
    return tuple((lang, b" ".join(x)) for lang, x in sorted(texts.items()))


def identify_language(
    docs: DataFrame, samples: tuple[tuple[str, bytes], ...], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All columns of `docs`, with `lang_pred` and `lang_score` (0 to 1) added or replaced.

    The score is the share of phrases that the best language saves against the second best; with a
    single language it is 1. A null text, an empty one and one without letters get `und` and 0.
    With equal numbers of phrases, the language first in the alphabet wins.
    """
    names = [lang for lang, _ in samples]
    kept = docs.drop("lang_pred", "lang_score")

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = batch.column(batch.schema.get_field_index(text_col))
        letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        best = np.full(len(column), UNKNOWN, object)
        score = np.zeros(len(column))
        if names and letters.any():
            needed = phrases(column.filter(pa.array(letters)).to_pylist(), samples)
            best[letters] = np.array(names, object)[needed.argmin(axis=1)]
            low = np.sort(needed, axis=1)
            score[letters] = 1 - low[:, 0] / np.maximum(low[:, 1], 1e-12) if len(names) > 1 else 1.0
        return pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(best.tolist(), pa.string()), pa.array(score)],
            [*batch.schema.names, "lang_pred", "lang_score"],
        )

    schema = kept.selectExpr("*", "'' AS lang_pred", "0D AS lang_score").schema
    return map_arrow(kept, step, schema)
