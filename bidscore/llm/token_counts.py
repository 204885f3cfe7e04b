"""Count byte-level BPE tokens with a deterministic transducer.

Where white space follows another character, a word always ends, whatever came
before. The transducer therefore reads a text run by run, a run being white
space and the characters after it up to the next white space, and is back in
its start state after each. Its transitions hold the tokens that a run emits.
They are compiled when a run is first met: the vocabulary's word pattern splits
it, and its merges give each word's tokens. The table is emptied at its bound,
so memory does not grow with the corpus.

A chunk of text is summed up by its beginning up to the first such place, the
tokens emitted between there and the last one, and the unfinished end. These
summaries compose associatively, which is how the chunks of a long text are put
together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from bidscore.llm.byte_pairs import BytePairs, is_latin

MAX_RUNS = 400_000
CHUNK_CHARS = 1 << 16

# Python takes \x1c-\x1f for white space, the vocabulary's rules don't.
RUN = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
# How byte-level BPE splits a text into words before merging.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class CountingTransducer(dict):
    """Maps each run of characters to the tokens it emits."""

    def __init__(self, vocabulary: BytePairs):
        self.vocabulary = vocabulary

    def __missing__(self, run: str) -> int:
        if len(self) >= MAX_RUNS:
            self.clear()
        words = WORD.findall(run) if is_latin(run) else self.vocabulary.words(run)
        self[run] = tokens = sum(len(self.vocabulary.ids(word)) for word in words)
        return tokens

    def emitted(self, text: str) -> int:
        return sum(map(self.__getitem__, RUN.findall(text)))

    def summary(self, chunk: str) -> tuple[str, int, str | None]:
        """(beginning, tokens after it, unfinished end); no end if the chunk has no place where words surely end."""
        first, *rest = RUN.findall(chunk)
        return (first, sum(map(self.__getitem__, rest[:-1])), rest[-1]) if rest else (first, 0, None)

    def compose(self, left: tuple, right: tuple) -> tuple:
        if left[2] is None:
            return left[0] + right[0], right[1], right[2]
        if right[2] is None:
            return left[0], left[1], left[2] + right[0]
        return left[0], left[1] + self.emitted(left[2] + right[0]) + right[1], right[2]

    def count(self, text: str) -> int:
        """Tokens of a text without special tokens."""
        if len(text) <= CHUNK_CHARS:
            return self.emitted(text)
        chunks = (text[i:i + CHUNK_CHARS] for i in range(0, len(text), CHUNK_CHARS))
        beginning, tokens, end = reduce(self.compose, map(self.summary, chunks))
        return self.emitted(beginning) + tokens + self.emitted(end or "")


@lru_cache(1)
def transducer(path: str) -> CountingTransducer:
    """One per worker process; its compiled transitions serve all tasks of the worker."""
    return CountingTransducer(BytePairs(path))


def token_count(text: Column, vocabulary_path: str) -> Column:
    """Tokens of each text under a byte-level BPE vocabulary; 0 for a null or empty text.

    A special token's text counts as one token. ``vocabulary_path`` must be
    readable on every executor.
    """

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine = transducer(vocabulary_path)
        for texts in batches:
            yield pd.Series([
                sum(1 if i % 2 else machine.count(part) for i, part in enumerate(machine.vocabulary.split_special(t)))
                for t in texts
            ], dtype="int64")

    return counts(F.coalesce(text, F.lit("")))
