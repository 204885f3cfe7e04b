"""Phrases of two and three words that occur together more often than their parts suggest, per language.

Most word sequences of a corpus occur once, so counting them all exactly is what
costs. Three steps avoid it:

1. Sequences are hashed into buckets, whose number grows with the corpus. Tasks
   send each bucket summaries of what they read; merging them, a bucket keeps
   only so many counters, and when it has more it lowers all of them by the same
   amount (a Misra-Gries summary). With more counters than the bucket's
   occurrences divided by the threshold, everything frequent survives.
2. The survivors' hashes become a bit map, which has the same size for every
   corpus. A second pass over the texts counts exactly the sequences whose bit
   is set. A bit set by chance costs time and changes nothing.
3. Counts below the threshold are dropped, and the rest are scored with joins.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscore.llm.columns import quoted
from bidscore.storage import Stages

#: Bytes of text for each bucket of the first pass. They bound what a task holds of a bucket.
BUCKET_BYTES = 16 << 20
#: Counters of a bucket, as a multiple of the number that the threshold requires. More leave fewer chance survivors.
SPARE = 4
#: The bit map has two to this power bits (32 MB) for any corpus.
MAP_BITS = 28
BLOCK_BYTES = 2 << 20
REMEMBERED_WORDS = 250_000  # fewer than 2 ** WORD_BITS, with those of one block
WORD_BITS = 21
SUMMARY_ENTRIES = 1_000_000
COUNTED_PHRASES = 1_000_000
ROWS_AT_ONCE = 100_000

#: Bytes of a sequence's hash that are sent. Should two share them, both survive, and the second pass tells them apart.
HASH_BYTES = 6

LONGEST = 3
BREAK = b"\xff"  # occurs in no UTF-8 text
#: Lower-cases A-Z and turns the characters between pieces into breaks.
FOLDED = bytes(
    BREAK[0] if chr(b) in ".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def mixed(values: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def word_numbers(keys: np.ndarray, length: int) -> np.ndarray:
    """The numbers of each sequence's words, one row for each place in the sequence."""
    return np.stack([(keys >> (WORD_BITS * (length - 1 - i))) & ((1 << WORD_BITS) - 1) for i in range(length)])


def sequence_keys(numbers: np.ndarray) -> np.ndarray:
    """What ``word_numbers`` takes apart."""
    keys = np.zeros(numbers.shape[1], "int64")
    for row in numbers:
        keys = (keys << WORD_BITS) | row
    return keys


class Sequences:
    """Counts the word sequences of blocks of text. Words get numbers, so that sequences are counted as whole numbers."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.numbers[BREAK]
        self.words = [BREAK]
        self.hashes = np.zeros(1, dtype="uint64")

    def counted(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each length, the distinct sequences as rows of word numbers, and how often each occurs."""
        if len(self.numbers) > REMEMBERED_WORDS:
            self.forget()
        pieces = b" \xff ".join([text.encode() for text in texts]).translate(FOLDED).replace(BREAK, b" \xff ").split()
        line = np.fromiter(map(self.numbers.__getitem__, pieces), "int64", len(pieces))
        new = list(self.numbers)[len(self.words):]
        if len(self.numbers) >= 1 << WORD_BITS:
            raise OverflowError("too many different words in one block of text")
        self.words += new
        self.hashes = np.concatenate([self.hashes, np.fromiter(map(xxhash.xxh3_64_intdigest, new), "uint64", len(new))])
        found = []
        whole, keys = line > 0, line
        for length in range(1, LONGEST + 1):
            if length > 1:
                whole = whole[:-1] & (line[length - 1:] > 0)
                keys = (keys[:-1] << WORD_BITS) | line[length - 1:]
            distinct, times = np.unique(keys[whole], return_counts=True)
            found.append((word_numbers(distinct, length), times))
        return found

    def hashed(self, rows: np.ndarray, language: int) -> np.ndarray:
        value = np.full(rows.shape[1], language + len(rows), dtype="uint64")
        for words in rows:
            value = mixed(value) + self.hashes[words]
        return mixed(value)


def language_blocks(batch: pd.DataFrame) -> Iterator[tuple[str, list[str]]]:
    """Texts of one language, about ``BLOCK_BYTES`` characters at a time."""
    for language, texts in batch.groupby("lang", sort=False)["text"]:
        block, size = [], 0
        for text in texts:
            block.append(text)
            size += len(text)
            if size >= BLOCK_BYTES:
                yield language, block
                block, size = [], 0
        if block:
            yield language, block


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One entry for each key, in their order."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def planes(numbers: np.ndarray, kept: int) -> bytes:
    """The ``kept`` highest bytes of each number, all first bytes together, then all second ones. Sorted or small
    numbers share their first bytes, which Spark's compression then removes from the shuffle."""
    return np.ascontiguousarray(numbers.astype(">u8").view("uint8").reshape(-1, 8)[:, :kept].T).tobytes()


def from_planes(data: bytes, kept: int) -> np.ndarray:
    rows = np.zeros((len(data) // kept, 8), "uint8")
    rows[:, :kept] = np.frombuffer(data, "uint8").reshape(kept, -1).T
    return rows.view(">u8")[:, 0].astype("uint64")


class Summary:
    """A Misra-Gries summary: each counter falls short of the true count by ``missed`` at most."""

    def __init__(self, counters: int):
        self.counters = counters
        self.keys, self.counts = np.zeros(0, "uint64"), np.zeros(0, "int64")
        self.missed = 0

    def merge(self, keys: np.ndarray, counts: np.ndarray, missed: int = 0) -> None:
        self.keys, self.counts = summed(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        self.missed += missed
        excess = len(self.keys) - self.counters
        if excess > 0:
            lowered = int(np.partition(self.counts, excess - 1)[excess - 1])
            self.missed += lowered
            left = self.counts > lowered
            self.keys, self.counts = self.keys[left], self.counts[left] - lowered

    def frequent(self, threshold: int) -> np.ndarray:
        """All keys that may occur ``threshold`` times or more."""
        return self.keys[self.counts + self.missed >= threshold]


def survivors(texts: DataFrame, threshold: int, bucket_bits: int) -> np.ndarray:
    """The bit map of all sequences that may be frequent. Each bucket owns a stretch of it."""

    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequences, held, size = Sequences(), [], 0

        def dealt() -> pd.DataFrame:
            keys, counts = summed(*map(np.concatenate, zip(*held)))
            buckets = (keys >> np.uint64(64 - bucket_bits)).astype("int64") if bucket_bits else np.zeros(len(keys), "int64")
            present, starts = np.unique(buckets, return_index=True)
            ends = np.r_[starts[1:], len(keys)]
            return pd.DataFrame({
                "bucket": present, "keys": [planes(keys[a:b], HASH_BYTES) for a, b in zip(starts, ends)],
                "counts": [planes(counts[a:b], 8) for a, b in zip(starts, ends)]})

        for batch in batches:
            for language, block in language_blocks(batch):
                seed = xxhash.xxh3_64_intdigest(language) >> 8
                for rows, times in sequences.counted(block):
                    held.append((sequences.hashed(rows, seed), times))
                    size += len(times)
                if size > SUMMARY_ENTRIES:
                    merged = summed(*map(np.concatenate, zip(*held)))
                    held, size = [merged], len(merged[0])
                if size > SUMMARY_ENTRIES:
                    yield dealt()
                    held, size = [], 0
        if held:
            yield dealt()

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [(from_planes(k, HASH_BYTES), from_planes(c, 8).astype("int64"))
                 for k, c in zip(rows["keys"], rows["counts"])]
        occurrences = int(sum(counts.sum() for _, counts in parts))
        summary = Summary(SPARE * (occurrences // threshold + 1))
        held, size = [], 0
        for i, part in enumerate(parts, 1):
            held.append(part)
            size += len(part[0])
            if size >= summary.counters or i == len(parts):  # so each merge adds about as much as it goes through
                summary.merge(*map(np.concatenate, zip(*held)))
                held, size = [], 0
        bits = np.zeros(1 << (MAP_BITS - bucket_bits), dtype=bool)
        places = summary.frequent(threshold) >> np.uint64(64 - MAP_BITS)
        bits[(places & np.uint64(len(bits) - 1)).astype("int64")] = True
        return pd.DataFrame({"bucket": [rows["bucket"].iloc[0]], "bits": [np.packbits(bits).tobytes()]})

    stretches = texts.mapInPandas(summaries, "bucket long, keys binary, counts binary").groupBy("bucket").applyInPandas(
        merged, "bucket long, bits binary")
    whole = np.zeros(1 << (MAP_BITS - 3), dtype="uint8")
    for row in stretches.toLocalIterator():  # 32 MB in all, for any corpus
        size = len(row.bits)
        whole[row.bucket * size:(row.bucket + 1) * size] = np.frombuffer(row.bits, "uint8")
    return whole


def exact_counts(texts: DataFrame, bits: np.ndarray, threshold: int) -> DataFrame:
    """lang, phrase and its count for every sequence of one to three words with ``threshold`` or
    more occurrences. The empty phrase stands for all words of the language."""
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequences, marked = Sequences(), shared.value
        held: dict[tuple[str, int], list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        totals: Counter[str] = Counter()

        def entries() -> int:
            return sum(len(keys) for parts in held.values() for keys, _ in parts)

        def add_up() -> None:
            for kind, parts in held.items():
                held[kind] = [summed(*map(np.concatenate, zip(*parts)))]

        def taken() -> Iterator[pd.DataFrame]:
            add_up()
            for (language, length), [(keys, times)] in held.items():
                for start in range(0, len(keys), ROWS_AT_ONCE):
                    some = slice(start, start + ROWS_AT_ONCE)
                    phrases = [b" ".join([sequences.words[i] for i in numbers]).decode()
                               for numbers in word_numbers(keys[some], length).T.tolist()]
                    yield pd.DataFrame({"lang": language, "phrase": phrases, "f": times[some]})
            held.clear()

        for batch in batches:
            for language, block in language_blocks(batch):
                if len(sequences.numbers) > REMEMBERED_WORDS:  # they get new numbers with this block
                    yield from taken()
                seed = xxhash.xxh3_64_intdigest(language) >> 8
                for numbers, times in sequences.counted(block):
                    if len(numbers) == 1:
                        totals[language] += int(times.sum())
                    place = sequences.hashed(numbers, seed) >> np.uint64(64 - MAP_BITS)
                    bit = (marked[(place >> np.uint64(3)).astype("int64")] >> (7 - (place & np.uint64(7))).astype("uint8")) & 1
                    kept = np.flatnonzero(bit)
                    held[language, len(numbers)].append((sequence_keys(numbers[:, kept]), times[kept]))
                if entries() > COUNTED_PHRASES:
                    add_up()
                if entries() > COUNTED_PHRASES:
                    yield from taken()
        yield from taken()
        yield pd.DataFrame([(language, "", n) for language, n in totals.items()], columns=["lang", "phrase", "f"]).astype(
            {"lang": "str", "phrase": "str", "f": "int64"})

    counts = texts.mapInPandas(tally, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(
        F.sum("f").alias("f"))
    return counts.where((F.col("f") >= threshold) | (F.col("phrase") == ""))


def bucket_bits_for(size: int) -> int:
    """Enough buckets for ``size`` bytes of text, as a power of two and at most one for every byte of the bit map."""
    return min(MAP_BITS - 3, max(0, (size // BUCKET_BYTES).bit_length()))


def collocations(docs: DataFrame, threshold: int = 10, top: int = 2000, inside_percent: int = 50,
                 text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Words are what spaces and tabs separate; phrases don't cross the characters
    ``.,;:!?`` or line breaks. ``a`` is how often the phrase occurs, ``l`` and
    ``r`` how often the two parts of its weakest cut do, ``n`` the language's
    words, and ``score`` is 1,000,000 a^2 / (l r), rounded down. A phrase is left
    out if one longer phrase accounts for ``inside_percent`` of its occurrences.
    Equal scores are ordered by a, then by the phrase. A null language counts as
    ``und``, a null text as empty; a language without phrases gives no row.
    """
    texts = docs.select(
        F.coalesce(F.col(quoted(language_column)), F.lit("und")).alias("lang"),
        F.col(quoted(text_column)).alias("text")).where("text is not null")
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    bits = survivors(texts, threshold, bucket_bits_for(size))
    counts = Stages(docs.sparkSession, "phrases").write("counts", exact_counts(texts, bits, threshold))

    words = F.split("phrase", " ")
    phrases = counts.where("phrase != ''").withColumns({"words": words, "length": F.size(words)})
    candidates = phrases.where("length > 1").withColumnRenamed("f", "a")

    def part(first: str, length: str):
        return F.array_join(F.slice("words", F.expr(first), F.expr(length)), " ")

    def counts_as(name: str) -> DataFrame:
        return phrases.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("f").alias(name))

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.withColumns({"l_part": part("1", "k"), "r_part": part("k + 1", "length - k")})
    cuts = cuts.join(counts_as("l"), ["lang", "l_part"]).join(counts_as("r"), ["lang", "r_part"])
    wide = {name: f"CAST({name} AS DECIMAL(19, 0))" for name in "alr"}
    score = F.expr(f"({wide['a']} * {wide['a']} * 1000000) div ({wide['l']} * {wide['r']})")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = candidates.where("length > 2").select("lang", F.col("a").alias("longer"), F.explode(F.array_distinct(
        F.array(part("1", "length - 1"), part("2", "length - 1")))).alias("phrase"))
    inside = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = weakest.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
