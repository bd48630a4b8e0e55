"""Token ids of whole texts, word by word.

Texts are parted at white space and between letters and other characters, and each different word of a
batch is looked up once, however often it occurs. Only words that a task hasn't met lately are tokenized.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import WhitespaceSplit

#: Distinct words after which a task forgets those that it hasn't used lately.
REMEMBERED = 1 << 18
#: Bytes of text to encode at once, about: the more, the fewer times a common word is looked up.
ENCODED_BYTES = 4 << 20
#: New words that are tokenized at once.
LEARNED = 1 << 12

#: Texts in which parting at letters could change the ids: apostrophes (contractions are words of
#: their own), capitals whose lower case depends on their place, separators that not every pattern
#: counts as white space, and special tokens.
_DELICATE = re.compile("['İΣ\x1c-\x1f]|<\\|")
_RUNS = re.compile(r"[^\W\d_]+|(?:[^\w\s]|[\d_])+")

#: Byte-level models write printable Latin-1 bytes as themselves and the others from U+0100 on.
_PLAIN = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {byte: 256 + k for k, byte in enumerate(b for b in range(256) if b not in _PLAIN)}

_SPACE, _LETTER, _OTHER, _DOUBTFUL = range(4)
#: What each byte of UTF-8 is. A run of text with a doubtful one is looked at as a whole (see `_parts`).
_KINDS = np.full(256, _DOUBTFUL, np.uint8)
_KINDS[:128] = [_LETTER if chr(b).isalpha() else _OTHER for b in range(128)]
_KINDS[list(b" \t\n\v\f\r")] = _SPACE
_KINDS[list(b"'<\x1c\x1d\x1e\x1f")] = _DOUBTFUL
_KINDS = _KINDS.tobytes()


class Memory:
    """Ids by word. When it is full, it forgets what was not used since it was last full."""

    def __init__(self, limit: int):
        self.limit = limit
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def forget(self) -> None:
        """Make room if it is full; words count as used from now on."""
        if len(self.recent) > self.limit:
            self.recent, self.older = {}, self.recent

    def missing(self, words: list[str]) -> list[str]:
        """Those of the words that are unknown; all others count as used."""
        recent, older, out = self.recent, self.older, []
        for word in words:
            if word not in recent:
                if (ids := older.get(word)) is None:
                    out.append(word)
                else:
                    recent[word] = ids
        return out


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts in order, and how many come before each text and before the end.

    Runs of ASCII are in lower case and parted between letters and other characters. Those with doubtful
    characters are whole and unchanged.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    size = int(offsets[-1] - offsets[0])
    if not size:
        return pa.array([], pa.string()).dictionary_encode(), np.zeros(len(texts) + 1, np.int64)
    data, offsets = np.frombuffer(data, np.uint8, size, offsets[0]), offsets - offsets[0]
    kinds = np.frombuffer(data.tobytes().translate(_KINDS), np.uint8)
    filled = kinds != _SPACE
    begins_run = filled.copy()  # after white space, or where a text begins
    begins_run[1:] &= ~filled[:-1]
    at = offsets[offsets < size]
    begins_run[at] = filled[at]
    begins = begins_run.copy()
    begins[1:] |= filled[1:] & (kinds[1:] != kinds[:-1])
    starts = np.flatnonzero(begins)
    lower = np.frombuffer(bytearray(data.tobytes().lower()), np.uint8)
    doubtful = np.flatnonzero(kinds == _DOUBTFUL)
    if doubtful.size:
        runs = np.flatnonzero(begins_run)
        whole = np.zeros(len(runs), bool)
        whole[np.searchsorted(runs, doubtful, "right") - 1] = True
        first = begins_run[starts]
        starts = starts[first | ~whole[np.cumsum(first) - 1]]
        unchanged = np.repeat(whole, np.diff(runs, append=size))
        np.copyto(lower[runs[0] :], data[runs[0] :], where=unchanged)
    before = np.cumsum(filled, dtype=np.int32)
    bounds = np.append(before[starts] - 1, before[-1]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(lower[filled]))
    return words.dictionary_encode(), np.searchsorted(starts, offsets)


class WordEncoder:
    """Encodes texts word by word and remembers each word's ids.

    This gives the ids of the whole text for byte-level BPE tokenizers that put text in lower case, drop white
    space, never join what white space parts or letters with other characters, and mark the last token of a word.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        end = model["end_of_word_suffix"]
        # The words are remembered here, so the model need not remember them as well.
        self.tokenizer.model = BPE(model["vocab"], merges, cache_capacity=0, end_of_word_suffix=end)
        self.merger = Tokenizer(self.tokenizer.model)  # for words that are spelt in the model's letters
        self.merger.pre_tokenizer = WhitespaceSplit()
        self.ends_word = np.zeros(max(model["vocab"].values()) + 1, bool)
        self.ends_word[[i for token, i in model["vocab"].items() if token.endswith(end)]] = True
        self.memory = Memory(REMEMBERED)

    def _learn(self, words: list[str]) -> None:
        known, plain, spelt, others = self.memory.recent, [], [], []
        for word in words:
            if not word.isalpha() or not word.islower():
                others.append(word)
            elif word.isascii():
                plain.append(word)
                spelt.append(word)
            elif max(word) < "ɐ":  # a word of Latin letters
                plain.append(word)
                spelt.append(word.encode().decode("latin-1").translate(BYTE_LETTERS))
            else:
                others.append(word)
        for at in range(0, len(plain), LEARNED):
            found = self.merger.encode_batch_fast([" ".join(spelt[at : at + LEARNED])], add_special_tokens=False)[0]
            ids = np.array(found.ids, "<u4")
            ends, ids = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist(), ids.tobytes()
            known.update(zip(plain[at : at + LEARNED], [ids[a:b] for a, b in zip([0, *ends], ends)], strict=True))
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            known[word] = np.array(found.ids, "<u4").tobytes()

    def _parts(self, run: str) -> list[str]:
        """The words of a run of text without white space."""
        if run.isascii() or run.isalpha() and run.islower():
            return [run]
        if _DELICATE.search(run) or not unicodedata.is_normalized("NFC", run):
            return [run]
        return _RUNS.findall(run.lower())

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of each of the different words."""
        self.memory.forget()
        new, known = self.memory.missing(words), self.memory.recent
        whole, parted = [], {}
        for word in new:
            if word.isascii() or (parts := self._parts(word)) == [word]:
                whole.append(word)
            else:
                parted[word] = parts
        self._learn(whole)
        self._learn(self.memory.missing(list({part for parts in parted.values() for part in parts})))
        for word, parts in parted.items():
            known[word] = b"".join([known[part] for part in parts])
        return list(map(known.__getitem__, words))

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers; a null has none."""
        words, bounds = _words(texts)
        known = pa.array(self._ids(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        _, ends, ids = known.take(words.indices).buffers()
        if not len(words):
            return [b""] * len(texts)
        bounds, ids = np.frombuffer(ends, np.int64)[bounds].tolist(), memoryview(ids)
        return [bytes(ids[a:b]) for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a worker process."""
    return WordEncoder(definition)
