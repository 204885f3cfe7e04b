"""Every character gives the tokens that the tokenizer itself gives, alone and inside a word."""

from __future__ import annotations

import os
import sys

import pytest
from tokenizers import Tokenizer

from bidscore.llm import bpe_codec, token_counts
from bidscore.llm.byte_pairs import BytePairs

CHARACTERS = [chr(i) for i in range(0x32000) if not 0xD800 <= i < 0xE000] + [chr(sys.maxunicode)]
TEXTS = [text for c in CHARACTERS for text in (f"x{c}y 1{c}", f"Ab {c}")]


def expected(path: str) -> list[list[int]]:
    return [e.ids for e in Tokenizer.from_file(path).encode_batch(TEXTS, add_special_tokens=False)]


def test_counts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    machine = token_counts.transducer(path)
    wrong = [text for text, ids in zip(TEXTS, expected(path)) if machine.count(text) != len(ids)]
    assert wrong == []


@pytest.mark.parametrize("words", [[], ["ab", "x", "é"]])
def test_ids(tmp_path, words):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    vocabulary, lexicon = BytePairs(path), tmp_path / "lexicon.bin"
    lexicon.write_bytes(bpe_codec.to_bytes(bpe_codec.build({word: vocabulary.ids(word) for word in words})))
    coded = bpe_codec.Codec(path, str(lexicon)).code(TEXTS)
    assert [text for text, ids, (own, _) in zip(TEXTS, expected(path), coded) if bpe_codec.packed(ids) != own] == []
