"""Encode texts with a word-level BPE vocabulary and decode them again.

The corpus's most frequent words are encoded once and compiled into a lexicon
(``word_lexicon``), which every executor maps into memory. Other words are
merged by the vocabulary's rules. Both ways give the same ids; the lexicon only
saves work.
"""

from __future__ import annotations

import re
import struct
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscore.llm.byte_pairs import BytePairs, is_latin
from bidscore.llm.columns import quoted
from bidscore.llm.word_lexicon import WordLexicon, build, to_bytes
from bidscore.storage import file_system, work_dir

LEXICON_WORDS = 1 << 16
REMEMBERED_WORDS = 250_000
BLOCK_CHARS = 1 << 20

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


#: Characters at which str.split() parts a text although the vocabulary's rule does not take them for white space.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def runs_of(text: str) -> list[str]:
    """The text cut at white space. No word spans two runs, so each can be encoded by itself."""
    return re.split(r"[^\S\x1c-\x1f]+", text) if any(c in text for c in SEPARATORS) else text.split()


def words_of(text: str) -> list[str]:
    """The words of a text: composed characters, lower case, white space dropped."""
    if text.isascii():
        return WORD.findall(text.lower())
    # Sigma first: str.lower() would write it differently at the end of a word.
    return WORD.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())


def frequent_words(docs: DataFrame, text_column: str = "text", limit: int = LEXICON_WORDS) -> list[str]:
    """The ``limit`` most frequent words of the corpus; ties go to the word that sorts first.

    A run of characters that a task meets only once is not counted, which keeps
    the long tail of rare words out of the shuffle.
    """

    def tally(counts: Counter[str]) -> pd.DataFrame:
        words: Counter[str] = Counter()
        for run, n in counts.items():
            if n > 1:
                for word in words_of(run):
                    words[word] += n
        counts.clear()
        return pd.DataFrame(words.items(), columns=["word", "n"]).astype({"word": "str", "n": "int64"})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                runs.update(runs_of(text))
                if len(runs) > 2 * REMEMBERED_WORDS:
                    yield tally(runs)
        yield tally(runs)

    texts = docs.select(F.col(quoted(text_column)).alias("text")).where("text is not null")
    counted = texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [row.word for row in counted.orderBy(F.desc("n"), "word").limit(limit).collect()]


def publish_lexicon(docs: DataFrame, vocabulary: BytePairs, text_column: str = "text") -> str:
    """Compile the corpus's frequent words and hand the file to all executors; returns its name."""
    spark = docs.sparkSession
    entries = {word: vocabulary.ids(word) for word in frequent_words(docs, text_column)}
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = f"{work_dir(spark, 'lexicon')}/{name}"
    fs, target = file_system(spark, path)
    out = fs.create(target)
    out.write(bytearray(to_bytes(build(entries))))
    out.close()
    spark.sparkContext.addFile(fs.makeQualified(target).toString())
    return name


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Codec:
    """Encodes and decodes with one vocabulary and lexicon, remembering a bounded number of runs."""

    def __init__(self, vocabulary_path: str, lexicon_path: str):
        self.vocabulary = BytePairs(vocabulary_path)
        self.lexicon = WordLexicon(lexicon_path)
        self.forget()

    def forget(self) -> None:
        special = self.vocabulary.special
        self.ids = {token: packed([i]) for token, i in special.items()}
        self.text = {token: token + " " for token in special}

    def learn(self, runs: list[str]) -> None:
        """Encode and decode runs of characters that are not remembered."""
        split = [words_of(run) if is_latin(run) else self.vocabulary.words(run) for run in runs]
        words = list(set().union(*split))
        known, tokens = {}, self.vocabulary.tokens
        for word, number in zip(words, self.lexicon.numbers(words).tolist()):
            known[word] = self.lexicon.ids_of(number) if number >= 0 else self.vocabulary.ids(word)
        for run, parts in zip(runs, split):
            ids = [i for word in parts for i in known[word]]
            self.ids[run] = packed(ids)
            self.text[run] = "".join([tokens[i] for i in ids])

    def code(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """For each text its ids as little-endian 32-bit integers, and the text decoded from them."""
        if len(self.ids) > REMEMBERED_WORDS:
            self.forget()
        split = [self.runs(text) for text in texts]
        self.learn([run for run in set().union(*split) if run not in self.ids])
        for runs in split:
            yield b"".join(map(self.ids.__getitem__, runs)), "".join(map(self.text.__getitem__, runs))[:-1]

    def runs(self, text: str) -> list[str]:
        parts = self.vocabulary.split_special(text)
        return [run for i, part in enumerate(parts) for run in ([part] if i % 2 else runs_of(part))]


@lru_cache(1)
def codec(vocabulary_path: str, lexicon_name: str) -> Codec:
    """One per worker process."""
    return Codec(vocabulary_path, SparkFiles.get(lexicon_name))


def blocks(texts: pd.Series) -> Iterator[list[str]]:
    """Successive texts, about ``BLOCK_CHARS`` characters at a time."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def encode_and_decode(text: Column, vocabulary_path: str, lexicon_name: str) -> Column:
    """A struct of ``ids`` (binary: little-endian 32-bit integers) and ``decoded`` (the text they stand for).

    A null text counts as empty and gives no ids. ``lexicon_name`` comes from
    ``publish_lexicon``; ``vocabulary_path`` must be readable on every executor.
    """

    @F.pandas_udf("ids binary, decoded string")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(vocabulary_path, lexicon_name)
        for batch in batches:
            yield pd.DataFrame([row for block in blocks(batch) for row in own.code(block)], columns=["ids", "decoded"])

    return code(F.coalesce(text, F.lit("")))
