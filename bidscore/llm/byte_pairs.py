"""Byte-pair vocabularies in the ``tokenizers`` JSON format."""

from __future__ import annotations

import re

from tokenizers import Tokenizer


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


LETTERS = byte_letters()


def is_latin(text: str) -> bool:
    """Whether all characters are in Latin-1, whose letters, digits and cases every Unicode version knows alike."""
    return text.isascii() or max(text) < "\u0100"


class BytePairs:
    """A vocabulary's merges for single words, and its special tokens."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.merge = tokenizer.model.tokenize
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.special = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
        #: Each id's token, followed by a blank.
        self.tokens = [f"{tokenizer.id_to_token(i)} " for i in range(tokenizer.get_vocab_size())]

    def ids(self, word: str) -> list[int]:
        """The token ids of one word that holds no special token."""
        if not (word.isascii() and word.isprintable() and " " not in word):  # those letters stand for themselves
            word = word.encode().decode("latin-1").translate(LETTERS)
        return [piece.id for piece in self.merge(word)]

    def words(self, text: str) -> list[str]:
        """The text's words just as the tokenizer normalises and splits it, whatever Unicode version it knows."""
        text = self.normalizer.normalize_str(text) if self.normalizer else text
        return [text[start:end] for _, (start, end) in self.splitter.pre_tokenize_str(text)]

    def split_special(self, text: str) -> list[str]:
        """Plain texts and special tokens by turns; special tokens are at the odd places."""
        if not any(token in text for token in self.special):
            return [text]
        return re.split("(" + "|".join(map(re.escape, self.special)) + ")", text)
