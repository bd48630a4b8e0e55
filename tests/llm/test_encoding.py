"""Word-by-word encoding gives the tokenizer's ids and looks each different word up once."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stakelake.llm.encoding import WordEncoder


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_ids_are_those_of_the_whole_text(definition):
    # Made up for the test: random runs of characters that are easy to part or to put in lower case wrongly.
    pieces = [*"aAbJz  \t\n\x1c\x85\xa0'<|.,-_09éÉßİΣσςſ̌́中😀½ª", "<|endoftext|>", "'S", "I'm", "　", "Ё"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(5000)] + [None, "", "x" * 5000, "end"]
    tokenizer, encode = Tokenizer.from_str(definition), WordEncoder(definition)
    expected = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encode(pa.array(texts)) == expected
    assert encode(pa.array(texts).slice(9, 4000)) == expected[9:4009]
    for few in ([], [None], ["", " \n"], ["　"]):
        assert encode(pa.array(few, pa.string())) == [b""] * len(few)


def test_a_word_is_tokenized_once_whatever_stands_around_it(definition):
    encode = WordEncoder(definition)
    encode(pa.array(["Tree tree, (TREE) tree; tree42", "a tree."]))
    letters = [word for word in encode.memory.recent if word.isalpha()]
    assert sorted(letters) == ["a", "tree"]
