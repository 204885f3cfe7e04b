"""Score texts with a bigram language model that knows every word and word pair of its corpus.

Words and bigrams are counted exactly, in buckets of their hashes; these tables
grow with the corpus. Every worker gets the most frequent ones in two Bloom
filters of fixed size. What a text has besides those is looked up in its bucket.

A word's probability mixes its share among the followers of the word before with
its share in the corpus; how much goes to the latter is the share of bigrams that
the corpus has only once, which estimates how often a new text has an unknown one.
So a text's log probability is a sum over words alone and a gain for each known
bigram, and the two can be looked up in different places.

Next to the model's score each text gets an exact unigram score. The most
frequent words' counts are sent to all workers for it, up to a fixed number, and
the other words meet their counts in their buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscore.llm.bloom_counts import BloomCounts, part_of
from bidscore.llm.columns import quoted
from bidscore.llm.word_hashes import mixed, run_hashes, word_hashes
from bidscore.storage import Stages, release_shuffle_files

FILTER_BYTES = 1 << 25
BITS_FOR_ENTRY = 10
#: Levels for each doubling of a count: words are stored finer than bigrams.
STEPS = {1: 4, 2: 1}
FREQUENT_WORDS = 1 << 18
BLOCK_WORDS = 150_000
BUCKET_BYTES = 4 << 20
BEGIN, END = np.array([1, 2], dtype="uint64")
#: Rows whose answers are put together at once, as a power of two.
BLOCK_ROWS = 12
#: Buckets are asked in so many turns, so that only one turn's shuffle is on disk.
TURNS = 4
#: In place of a turn: the sums of whole rows, and bigrams with a word whose count is still open.
WHOLE, OPEN_WORDS = -1, -2

#: In place of a count: it is not known yet.
OPEN = -1
#: A bigram of a text (``row``) with a word whose count is still open.
ASK = np.dtype([("row", "int64"), ("pair", "uint64"), ("before", "uint64"), ("now", "uint64"),
                ("n_before", "float64"), ("n_now", "float64")])


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some rows, their texts' words (begin and end marks included) in one array, and where each text starts."""
    for batch in batches:
        first, size, texts = 0, 0, []
        for at, text in enumerate(batch.column("text")):
            texts.append(word_hashes(text.as_py()))
            size += len(texts[-1])
            if size >= BLOCK_WORDS or at + 1 == batch.num_rows:
                lengths = np.array([len(t) + 2 for t in texts])
                words = np.concatenate(list(chain.from_iterable(([BEGIN], t, [END]) for t in texts)), dtype="uint64")
                yield batch.slice(first, len(texts)), words, np.cumsum(lengths) - lengths
                first, size, texts = at + 1, 0, []


def packed(places: np.ndarray, *arrays: np.ndarray) -> list[tuple]:
    """(place, bytes of each array's values there) for every place that occurs."""
    order = np.argsort(places, kind="stable")
    found, starts = np.unique(places[order], return_index=True)
    parts = zip(*(np.split(values[order], starts[1:]) for values in arrays))
    return [(place, *(part.tobytes() for part in each)) for place, each in zip(found.tolist(), parts)]


def joined(parts: pd.Series, kind: str | np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(parts), kind)


def looked_up(keys: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The count of each wanted key, 0 for one that is not among the sorted ``keys``."""
    if not len(keys):
        return np.zeros(len(wanted), dtype="int64")
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, counts[at], 0)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype("int64")


def count_ngrams(texts: DataFrame, buckets: int) -> DataFrame:
    """(length, bucket, keys, counts): all words and bigrams, each bucket's keys in order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, starts in blocks(batches):
            inside = np.ones(len(words), dtype=bool)
            inside[starts] = False
            for length, keys in ((1, mixed(words[inside])), (2, run_hashes(words, 2)[inside[1:]])):
                keys, counts = np.unique(keys, return_counts=True)
                found = packed(part_of(keys, buckets), keys, counts)
                frame = pd.DataFrame(found, columns=["bucket", "keys", "counts"])
                frame.insert(0, "length", length)
                yield pa.RecordBatch.from_pandas(frame.astype({"length": "int32", "bucket": "int32"}), preserve_index=False)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        length = int(group["length"].iloc[0])
        keys, counts = summed(joined(group["keys"], "uint64"), joined(group["counts"], "int64"))
        return pd.DataFrame([(int(group["length"].iloc[0]), int(group["bucket"].iloc[0]), keys.tobytes(), counts.tobytes())],
                            columns=["length", "bucket", "keys", "counts"])

    columns = "length int, bucket int, keys binary, counts binary"
    return texts.mapInArrow(count, columns).groupBy("length", "bucket").applyInPandas(merge, columns)


def histogram(counted: DataFrame) -> pd.DataFrame:
    """(length, power, ngrams, occurrences) of the n-grams whose count is in [2 ** power, 2 ** (power + 1))."""

    def powers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, packed in zip(batch["length"], batch["counts"]):
                counts = np.frombuffer(packed, "int64")
                power = np.log2(counts).astype("int64")
                yield pd.DataFrame({"length": length, "power": np.arange(64), "ngrams": np.bincount(power, minlength=64),
                                    "occurrences": np.bincount(power, counts, 64).astype("int64")})

    return counted.select("length", "counts").mapInPandas(
        powers, "length int, power int, ngrams long, occurrences long").groupBy("length", "power").agg(
        F.sum("ngrams").alias("ngrams"), F.sum("occurrences").alias("occurrences")).where("ngrams > 0").toPandas()


def smallest_power(rows: pd.DataFrame, size: pd.Series, limit: int) -> int:
    """The smallest power from which on the sizes add up to ``limit`` at most."""
    fits = size.groupby(rows["power"]).sum().sort_index(ascending=False).cumsum() <= limit
    return min(fits.index[fits], default=64)


def fill_filter(counted: DataFrame, length: int, least: int, buckets: int) -> BloomCounts:
    """The filter of one n-gram length. Each bucket fills its own part, so the parts are just put together."""
    part_bytes = max(8, FILTER_BYTES // buckets)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for bucket, keys, counts in zip(batch["bucket"], batch["keys"], batch["counts"]):
                keys, counts = np.frombuffer(keys, "uint64"), np.frombuffer(counts, "int64")
                # As if it were the only part; its keys land where they will in the whole.
                part = BloomCounts(np.zeros(part_bytes, dtype="uint8"), 1, STEPS[length])
                part.add(keys[counts >= least], counts[counts >= least])
                yield pd.DataFrame({"bucket": [bucket], "bits": [part.bits.tobytes()]})

    bits = np.zeros((buckets, part_bytes), dtype="uint8")
    rows = counted.where(F.col("length") == length).select("bucket", "keys", "counts")
    for row in rows.mapInPandas(fill, "bucket int, bits binary").toLocalIterator():
        bits[row.bucket] = np.frombuffer(row.bits, "uint8")
    return BloomCounts(bits.ravel(), buckets, STEPS[length])


def frequent_counts(counted: DataFrame, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys, in order, and counts of the words seen at least ``least`` times."""

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, counts in zip(batch["keys"], batch["counts"]):
                often = np.frombuffer(counts, "int64") >= least
                yield pd.DataFrame({"keys": [np.frombuffer(keys, "uint64")[often].tobytes()],
                                    "counts": [np.frombuffer(counts, "int64")[often].tobytes()]})

    rows = counted.where("length = 1").select("keys", "counts").mapInPandas(take, "keys binary, counts binary").collect()
    keys = np.frombuffer(b"".join(bytes(row["keys"]) for row in rows), "uint64")
    order = np.argsort(keys)
    return keys[order], np.frombuffer(b"".join(bytes(row["counts"]) for row in rows), "int64")[order]


SUMS = "row long, id long, held_out boolean, n_tokens long, known long, logs double, gain double"
PAIR_ASKS = "bucket int, keys binary, rows binary, odds binary, words binary"


@dataclass
class Mixture:
    """How a word's two shares are mixed, from the corpus's tokens, distinct words and bigrams seen once."""

    tokens: int
    kinds: int
    once: int

    @property
    def unseen(self) -> float:
        return (self.once + 1) / (self.tokens + 1)

    def odds(self, before: np.ndarray, now: np.ndarray) -> np.ndarray:
        """What a bigram's count is multiplied with to give its part of the probability over that of the word alone."""
        ratio = (1 - self.unseen) / self.unseen * (self.tokens + self.kinds + 1)
        return ratio / (np.maximum(before, 1.0) * (np.maximum(now, 0) + 1.0))


def look_up_words(asked: DataFrame, words: DataFrame, buckets: int, mixture: Mixture) -> DataFrame:
    """Find the open word counts of (bucket, asks), first the word before's, and ask for the bigrams (``PAIR_ASKS``)."""

    def place(asks: np.ndarray, name: str) -> np.ndarray:
        # A known word may be very frequent, so only open ones choose the bucket.
        return part_of(np.where(asks[f"n_{name}"] == OPEN, asks[name], asks["pair"]), buckets)

    def answered(asked: pd.DataFrame, table: pd.DataFrame, name: str) -> tuple[np.ndarray, np.ndarray]:
        asks = joined(asked["asks"], ASK).copy()
        still_open = asks[f"n_{name}"] == OPEN
        asks[f"n_{name}"][still_open] = looked_up(
            joined(table["keys"], "uint64"), joined(table["counts"], "int64"), asks[name][still_open])
        return asks, still_open

    def before(asked: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        asks, _ = answered(asked, table, "before")
        return pd.DataFrame(packed(place(asks, "now"), asks), columns=["bucket", "asks"])

    def now(asked: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        asks, was_open = answered(asked, table, "now")
        odds = mixture.odds(asks["n_before"], asks["n_now"]).astype("float32")
        found = packed(part_of(asks["pair"], buckets), asks["pair"], asks["row"], odds,
                       np.where(was_open, asks["n_now"], OPEN).astype("int32"))
        return pd.DataFrame(found, columns=["bucket", "keys", "rows", "odds", "words"])

    table = words.groupBy("bucket")
    first = asked.groupBy("bucket").cogroup(table).applyInPandas(before, "bucket int, asks binary")
    return first.groupBy("bucket").cogroup(table).applyInPandas(now, PAIR_ASKS)


def look_up(asked: DataFrame, table: DataFrame, length: int) -> DataFrame:
    """(block, rows, known, logs, gain): sums of what rows ask for, words (1) for the unigram score or bigrams (2)."""

    def answer(asked: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        counts = looked_up(joined(table["keys"], "uint64"), joined(table["counts"], "int64"), joined(asked["keys"], "uint64"))
        none = np.zeros(len(counts))
        if length == 1:
            values = counts > 0, np.log10(counts + 1), none
        else:
            gain = np.log10(1 + joined(asked["odds"], "float32") * counts.astype("float64"))
            values = none, none, gain + np.log10(np.maximum(joined(asked["words"], "int32"), 0) + 1)
        rows, *found = sums(joined(asked["rows"], "int64"), *values)
        return pd.DataFrame(packed(rows >> BLOCK_ROWS, rows, *found), columns=["block", "rows", "known", "logs", "gain"])

    return asked.groupBy("bucket").cogroup(table.groupBy("bucket")).applyInPandas(
        answer, "block long, rows binary, known binary, logs binary, gain binary")


def answer_in_turns(stages: Stages, scored: DataFrame, words: DataFrame, pairs: DataFrame | None, buckets: int,
                    mixture: Mixture) -> DataFrame:
    """The answers (see ``look_up``) to all that the rows of ``scored`` ask for. What has been answered is removed.

    ``pairs`` is None where the filter has all bigrams, so none is asked for.
    """
    turns, tables = min(TURNS, buckets), {"scored": scored}
    open_words = scored.where(F.col("turn") == OPEN_WORDS).select("bucket", "asks")
    if not open_words.isEmpty():
        found = look_up_words(open_words, words, buckets, mixture)
        tables["open_words"] = stages.write("open_words", found.withColumn("turn", F.col("bucket") % turns), "turn")
        stages.drop_part("scored", f"turn={OPEN_WORDS}")
    answers = []
    for turn in range(turns):
        release_shuffle_files(stages.spark)
        mine = F.col("bucket") % turns == turn
        asked = {name: table.where(F.col("turn") == turn) for name, table in tables.items()}
        found = look_up(asked["scored"].where("odds is null").select("bucket", "keys", "rows"), words.where(mine), 1)
        if pairs is not None:
            rare = reduce(DataFrame.unionByName, [
                table.where("odds is not null").select("bucket", "keys", "rows", "odds", "words") for table in asked.values()])
            found = found.unionByName(look_up(rare, pairs.where(mine), 2))
        answers.append(stages.write(f"answers-{turn}", found))
        for name in tables:
            stages.drop_part(name, f"turn={turn}")
    release_shuffle_files(stages.spark)
    return reduce(DataFrame.unionByName, answers)


def sums(rows: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct rows, and each array's sums over them."""
    owners, place = np.unique(rows, return_inverse=True)
    return owners, *(np.bincount(place, each, len(owners)) for each in values)


def by_row(answers: DataFrame) -> DataFrame:
    """(row, more_known, more_logs, more_gain) from the blocks' answers of all buckets."""

    def together(group: pd.DataFrame) -> pd.DataFrame:
        rows, known, logs, gain = sums(joined(group["rows"], "int64"),
                                       *(joined(group[name], "float64") for name in ("known", "logs", "gain")))
        return pd.DataFrame({"row": rows, "more_known": known.astype("int64"), "more_logs": logs, "more_gain": gain})

    return answers.groupBy("block").applyInPandas(
        together, "row long, more_known long, more_logs double, more_gain double")


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every input row.

    The model learns from the rows for which ``held_out`` is false. A text's
    tokens are its words and one end. ``base_score`` is the sum over tokens of
    log10((c + 1) / (N + V + 1)) with a token's count c, all N counts and V
    distinct tokens of the training texts; ``score`` is the model's log10
    probability of the text. A null text counts as empty. Without training texts
    both scores are those of a uniform choice. Ids are whole numbers or null.
    """
    spark = docs.sparkSession
    stages = Stages(spark, "language_model")
    text = F.coalesce(F.col(quoted(text_column)), F.lit("")).alias("text")
    rows = docs.select(F.col(quoted(id_column)).cast("long").alias("id"), held_out.alias("held_out"), text)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    counted = stages.write("counts", count_ngrams(rows.where(~F.col("held_out")).select("text"), buckets))

    release_shuffle_files(spark)
    spread = histogram(counted)
    words, pairs = spread[spread["length"] == 1], spread[spread["length"] == 2]
    mixture = Mixture(int(words["occurrences"].sum()), int(words["ngrams"].sum()),
                      int(pairs["ngrams"][pairs["power"] == 0].sum()))
    limit = 8 * FILTER_BYTES // BITS_FOR_ENTRY
    least_pair = 2 ** smallest_power(pairs, pairs["ngrams"] * (1 + STEPS[2] * pairs["power"]), limit)
    least_word = 2 ** smallest_power(words, words["ngrams"] * (1 + STEPS[1] * words["power"]), limit)
    # A word that is missing where all words are has the count 0.
    other_word = 0 if least_word == 1 else OPEN
    shared = spark.sparkContext.broadcast((
        fill_filter(counted, 1, least_word, buckets), fill_filter(counted, 2, least_pair, buckets),
        frequent_counts(counted, 2 ** smallest_power(words, words["ngrams"], FREQUENT_WORDS)),
    ))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_words, frequent_pairs, (frequent, frequency) = shared.value
        next_row = TaskContext.get().partitionId() << 40
        for batch, sequence, starts in blocks(batches):
            inside = np.ones(len(sequence), dtype=bool)
            inside[starts] = False
            follows = inside[1:]
            owner = (np.cumsum(~inside) - 1)[1:][follows]
            # Begin marks are never counted as words; there is one for each end.
            kinds_here, place = np.unique(mixed(np.where(sequence == BEGIN, END, sequence)), return_inverse=True)
            exact = looked_up(frequent, frequency, kinds_here)
            counts = exact.astype("float64")
            counts[exact == 0] = frequent_words.counts(kinds_here[exact == 0])
            counts[counts < least_word] = other_word
            counts[exact > 0] = exact[exact > 0]
            before, now = place[:-1][follows], place[1:][follows]
            n_before, n_now, n_exact = counts[before], counts[now], exact[now]
            pair = run_hashes(sequence, 2)[follows]
            word_open = (n_before == OPEN) | (n_now == OPEN)
            possible = (n_before > 0) & (n_now > 0)
            together = np.zeros(len(pair))
            together[possible] = np.minimum(frequent_pairs.counts(pair[possible]), n_before[possible])
            together[together < least_pair] = 0
            odds = mixture.odds(n_before, n_now)
            texts_here = batch.num_rows
            rows_here = next_row + np.arange(texts_here)
            next_row += texts_here
            summed_up = {
                "row": pa.array(rows_here), "id": batch.column("id"), "held_out": batch.column("held_out"),
                "n_tokens": pa.array(np.bincount(owner, minlength=texts_here)),
                "known": pa.array(np.bincount(owner, n_exact > 0, texts_here).astype("int64")),
                "logs": pa.array(np.bincount(owner, np.log10(n_exact + 1), texts_here)),
                "gain": pa.array(np.bincount(
                    owner, np.log10((1 + odds * together) * (np.maximum(n_now, 0) + 1)), texts_here)),
            }
            empty = {"bucket": pa.int32(), "keys": pa.binary(), "rows": pa.binary(), "odds": pa.binary(),
                     "words": pa.binary(), "asks": pa.binary()}

            def asking(names: list[str], found: list[tuple]) -> pa.RecordBatch:
                values = dict(zip(names, zip(*found)))
                return pa.RecordBatch.from_pydict({c: pa.nulls(len(found), a.type) for c, a in summed_up.items()} | {
                    c: pa.array(values[c], t) if c in values else pa.nulls(len(found), t) for c, t in empty.items()})

            yield pa.RecordBatch.from_pydict(summed_up | {c: pa.nulls(texts_here, t) for c, t in empty.items()})
            rare = n_exact == 0
            yield asking(["bucket", "keys", "rows"], packed(
                part_of(kinds_here[now[rare]], buckets), kinds_here[now[rare]], rows_here[owner[rare]]))
            rare = possible & (together == 0) & (least_pair > 1)
            yield asking(["bucket", "keys", "rows", "odds", "words"], packed(
                part_of(pair[rare], buckets), pair[rare], rows_here[owner[rare]], odds[rare].astype("float32"),
                np.full(rare.sum(), OPEN, dtype="int32")))
            asks = np.empty(word_open.sum(), ASK)
            for name, values in (("row", rows_here[owner]), ("pair", pair), ("before", kinds_here[before]),
                                 ("now", kinds_here[now]), ("n_before", n_before), ("n_now", n_now)):
                asks[name] = values[word_open]
            first = np.where(asks["n_before"] == OPEN, asks["before"], asks["pair"])
            yield asking(["bucket", "asks"], packed(part_of(first, buckets), asks))

    turn = F.when(F.col("asks").isNotNull(), OPEN_WORDS).otherwise(
        F.coalesce(F.col("bucket") % min(TURNS, buckets), F.lit(WHOLE)))
    scored = stages.write("scored", rows.mapInArrow(score, f"{SUMS}, {PAIR_ASKS}, asks binary").withColumn("turn", turn), "turn")
    shared.destroy()
    words_table, pairs_table = (counted.where(F.col("length") == n).select("bucket", "keys", "counts") for n in (1, 2))
    answers = answer_in_turns(
        stages, scored, words_table, pairs_table if least_pair > 1 or least_word > 1 else None, buckets, mixture)
    stages.drop("counts")
    local = scored.where(F.col("turn") == WHOLE).select("row", "id", "held_out", "n_tokens", "known", "logs", "gain")
    whole = local.join(by_row(answers), "row", "left").fillna(0, ["more_known", "more_logs", "more_gain"])
    size = F.col("n_tokens") * float(np.log10(mixture.tokens + mixture.kinds + 1))
    return whole.select(
        F.col("id").alias(id_column), "held_out", "n_tokens",
        (F.col("known") + F.col("more_known")).alias("n_known"),
        F.lit(mixture.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("more_logs") - size).alias("base_score"),
        (F.col("gain") + F.col("more_gain") + F.col("n_tokens") * float(np.log10(mixture.unseen)) - size).alias("score"))
