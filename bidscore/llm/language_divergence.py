"""Judge documents by how far their letters and common words are from normal text of a language.

Every language of the corpus gets a reference: the shares of eight classes of
characters, and of its most common words, over all of its documents. A document
is held against each reference by Jensen-Shannon distance (0: equal shares,
1: nothing in common). It fails if it is too far from all languages in either
respect. Shares of a short text say little, so each distance only counts from a
minimum length on.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscore.llm.columns import packed, quoted, unpacked

COMMON_WORDS = 40
MIN_CHARS, MAX_CHAR_DISTANCE = 200, 0.25
MIN_WORDS, MAX_WORD_DISTANCE = 100, 0.36
KEPT_COUNTS = 400_000

CLASSES = 8


def byte_classes() -> np.ndarray:
    """The class of each UTF-8 byte: small letter, capital, digit, blank, line end, punctuation, other ASCII, or
    the first byte of any other character; bytes inside a character have none and get class 8."""
    classes = np.full(256, 6)
    classes[0x80:0xC0], classes[0xC0:] = CLASSES, 7
    for number, letters in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
                                      " \t", "\n\r", ".,;:!?'\"()-")):
        classes[list(letters.encode())] = number
    return classes


BYTE_CLASSES = byte_classes()


def class_counts(text: bytes) -> np.ndarray:
    by_byte = np.bincount(np.frombuffer(text, "uint8"), minlength=256)
    return np.bincount(BYTE_CLASSES, by_byte, CLASSES + 1)[:CLASSES]


def language_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, n) over all documents of (lang, text); a class of characters is the word ``"class <k>"``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: defaultdict[str, Counter[bytes]] = defaultdict(Counter)
        classes: defaultdict[str, np.ndarray] = defaultdict(lambda: np.zeros(CLASSES))

        def taken() -> pd.DataFrame:
            rows = [(lang, w.decode(), n) for lang, found in words.items() for w, n in found.items()]
            rows += [(lang, f"class {k}", int(n)) for lang, found in classes.items() for k, n in enumerate(found)]
            words.clear()
            classes.clear()
            return pd.DataFrame(rows, columns=["lang", "word", "n"]).astype({"n": "int64"})

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                raw = text.encode()
                classes[lang] += class_counts(raw)
                words[lang].update(raw.lower().split())
            if sum(map(len, words.values())) > KEPT_COUNTS:
                yield taken()
        yield taken()

    return docs.mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


@dataclass
class References:
    """Per language, the shares of character classes, and of common words with all other words as the last.

    Languages have few common words in common, so each word only has the languages in which it is one, and its
    shares there.
    """

    languages: list[str]
    classes: np.ndarray
    common: dict[bytes, int]
    owners: list[np.ndarray]
    shares: list[np.ndarray]

    @classmethod
    def learned(cls, docs: DataFrame, common_words: int = COMMON_WORDS) -> References:
        """From documents with (lang, text), for every language."""
        counts = language_counts(docs.where("lang is not null and text is not null"))
        is_class = F.col("word").rlike("^class [0-9]$")
        first = F.row_number().over(Window.partitionBy("lang", is_class).orderBy(F.desc("n"), "word"))
        # The first limit holds for all rows, so Spark can cut each task's words before they meet.
        top = counts.withColumn("place", first).where(F.col("place") <= max(common_words, CLASSES)).where(
            is_class | (F.col("place") <= common_words))
        sized = top.groupBy("lang").agg(F.sum("n").alias("size"), F.collect_list(F.struct("word", "n")).alias("top"))
        # A language with nothing but empty texts has no shares.
        rows = sized.where("size > 0").orderBy(F.desc("size"), "lang").collect()
        found = [{word: n for word, n in row.top} for row in rows]
        vocabulary = sorted({word for each in found for word in each if not word.startswith("class ")})
        classes = np.array([[each.get(f"class {k}", 0) for k in range(CLASSES)] for each in found], dtype=float).reshape(-1, CLASSES)
        common = {word: i for i, word in enumerate(vocabulary)}
        entries: list[list[tuple[int, float]]] = [[] for _ in range(len(common) + 1)]
        for language, each in enumerate(found):
            words = {common[word]: n for word, n in each.items() if word in common}
            # Every word is followed by a blank or a line end, near enough to size the share of the other words.
            words[len(common)] = max(classes[language, 3:5].sum() - sum(words.values()), 1)
            for word, n in words.items():
                entries[word].append((language, n / sum(words.values())))
        return cls([row.lang for row in rows], classes, {word.encode(): i for word, i in common.items()},
                   [np.array([language for language, _ in each], dtype="int64") for each in entries],
                   [np.array([share for _, share in each]) for each in entries])

    def word_distances(self, counts: np.ndarray) -> np.ndarray:
        """``js_distance`` of a text's common words from every language; only words that both have lower it from 1."""
        present = np.flatnonzero(counts)
        if not len(present):
            return np.ones(len(self.languages))
        owners = np.concatenate([self.owners[word] for word in present])
        q = np.concatenate([self.shares[word] for word in present])
        p = np.repeat(counts[present] / counts.sum(), [len(self.owners[word]) for word in present])
        terms = p * np.log2(p / (p + q)) + q * np.log2(q / (p + q))
        return np.sqrt(np.clip(1 + np.bincount(owners, terms, len(self.languages)) / 2, 0, 1))


def js_distance(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of one histogram from each row of ``references``; 1 for an empty one."""
    if not counts.sum():
        return np.ones(len(references))
    p, q = counts / counts.sum(), references / references.sum(1, keepdims=True)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.sqrt(np.clip(terms.sum(1) / 2, 0, 1))


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """How many words lie in a run of ``window`` words that occurs twice or more."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype="int64")
    runs = ids
    for shift in range(1, window):
        _, runs = np.unique(runs[:-1] * len(numbers) + ids[shift:], return_inverse=True)
    again = np.bincount(runs)[runs] > 1
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(window):
        covered[shift:shift + len(again)] |= again
    return int(covered.sum())


def measures(text: str, references: References) -> tuple:
    raw = text.encode()
    words = raw.split()
    lines = [line for line in text.split("\n") if line.encode().split()]
    classes = class_counts(raw)
    place = references.common.get
    common = np.bincount([place(w, len(references.common)) for w in raw.lower().split()],
                         minlength=len(references.common) + 1)
    char_distance, word_distance = js_distance(classes, references.classes), references.word_distances(common)
    letters = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    best = int(word_distance.argmin()) if references.languages else None
    far = best is not None and (
        classes.sum() >= MIN_CHARS and char_distance.min() > MAX_CHAR_DISTANCE
        or len(words) >= MIN_WORDS and word_distance.min() > MAX_WORD_DISTANCE
    )
    return (len(words), letters, sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), repeated_words(words),
            *((None, None, None) if best is None else
              (references.languages[best], float(char_distance.min()), float(word_distance.min()))), not far)


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "nearest_language string, char_distance double, word_distance double, near_a_language boolean")


def judge_by_language(docs: DataFrame, references: References, text_column: str = "text") -> DataFrame:
    """Every input row with the columns of ``MEASURES``, ``near_a_language`` being the verdict.

    Words are runs without ASCII white space. A null text counts as empty, and
    a text below both minimum lengths passes. Without any reference every text
    passes with null distances. The results replace input columns of the same
    name.
    """

    @F.pandas_udf(MEASURES)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in MEASURES.split(", ")]
        for texts in batches:
            yield pd.DataFrame([measures(text, references) for text in texts], columns=names)

    text = F.coalesce(F.col(quoted(text_column)), F.lit(""))
    judged = docs.select(packed(docs).alias("row"), measured(text).alias("m"))
    return judged.select(*unpacked(docs.columns, "row", **{
        part.split()[0]: F.col(f"m.{part.split()[0]}") for part in MEASURES.split(", ")}))
