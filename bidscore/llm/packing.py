"""Pack documents into training sequences of a fixed number of tokens, with hardly any padding.

Each task places the documents it reads one after another by the sum-of-squares
rule: of all windows that have room, and a new one, it takes the window that
leaves the smallest sum, over all fill levels, of the squared number of windows
at that level. That keeps the levels varied, so whatever comes next finds a
window that it fills well. Documents longer than a window are cut into whole
windows and a rest, and only the rest is placed.

Windows that are still open when a task ends are taken apart, and their pieces
are packed again, in as few tasks as their number allows. What is open after
that is joined end to end, cutting documents at the borders, so that at most one
sequence of each such task needs padding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bidscore.llm.bpe_codec import blocks, packed, runs_of
from bidscore.llm.byte_pairs import BytePairs
from bidscore.llm.columns import quoted
from bidscore.storage import Stages

WINDOW = 4096
REMEMBERED = 500_000
#: Pieces that one task packs in the second round; it holds only those of its open windows in memory.
PIECES_PER_TASK = 200_000

ID_BYTES = 4
PIECE = "key string, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class Remembered(dict):
    """Values by key, worked out when first asked for."""

    def __init__(self, work):
        super().__init__()
        self.work = work

    def __missing__(self, key):
        value = self[key] = self.work(key)
        return value


#: The vocabulary's rule for cutting lower-case text into words, spelled out for the characters of Latin-1.
LETTERS, DIGITS, SPACES = "a-zªµºß-öø-ÿ", "0-9²³¹¼-¾", "\\t-\\r \\x85\\xa0"
LATIN_WORD = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{DIGITS}]|[^{LETTERS}{DIGITS}{SPACES}]+")


class Encoder:
    """Token ids of texts as little-endian 32-bit integers.

    Texts in Latin-1 are cut into words here, which are merged once and then
    remembered. In other texts that is done with whatever white space
    separates, since the vocabulary's rules never look across it, and the
    tokenizer itself encodes what has other characters or special tokens.
    """

    def __init__(self, vocabulary_path: str):
        vocabulary = BytePairs(vocabulary_path)
        self.special = list(vocabulary.special)
        self.tokenizer = Tokenizer.from_file(vocabulary_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = Remembered(lambda word: packed(vocabulary.ids(word)))
        self.runs = Remembered(self.encode_run)

    def plain(self, text: str) -> bool:
        if not text.isascii():
            try:
                text.encode("latin-1")
            except UnicodeEncodeError:
                return False
        return not any(token in text for token in self.special)

    def encode_plain(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, LATIN_WORD.findall(text.lower())))

    def encode_run(self, run: str) -> bytes:
        if self.plain(run):
            return self.encode_plain(run)
        return packed(self.tokenizer.encode(run, add_special_tokens=False).ids)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            for memory in (self.runs, self.words):
                if len(memory) > REMEMBERED:
                    memory.clear()
            if self.plain(text):
                yield self.encode_plain(text)
            else:
                yield b"".join(map(self.runs.__getitem__, runs_of(text)))


@lru_cache(1)
def encoder_of(vocabulary_path: str) -> Encoder:
    """One per worker process, which keeps what it has learnt from task to task."""
    return Encoder(vocabulary_path)


class Windows:
    """The open windows of one task by fill level. ``place`` returns a window's pieces once it is full."""

    def __init__(self, size: int):
        self.size = size
        self.count = np.zeros(size + 1, dtype="int64")  # windows at each level
        self.open: dict[int, list[list[tuple]]] = {}

    def place(self, piece: tuple, length: int) -> list[tuple] | None:
        if length == self.size:
            return [piece]
        # What each choice adds to the sum of squares, halved: leaving level h for h + length, or opening a window.
        after = self.count[length + 1:].copy()
        after[-1] = 0  # full windows are closed and don't count
        added = after - self.count[1:self.size - length + 1] + 1
        added[self.count[1:self.size - length + 1] == 0] = np.iinfo("int64").max
        level = self.size - length - int(np.argmin(added[::-1]))  # of equally good levels the fullest
        if added[level - 1] > self.count[length]:
            level, pieces = 0, []
        else:
            self.count[level] -= 1
            pieces = self.open[level].pop()
        pieces.append(piece)
        if level + length == self.size:
            return pieces
        self.count[level + length] += 1
        self.open.setdefault(level + length, []).append(pieces)
        return None

    def left(self) -> list[tuple]:
        """The pieces of all open windows, the fullest windows first."""
        return [piece for level in sorted(self.open, reverse=True) for pieces in self.open[level] for piece in pieces]


def joined(pieces: list[tuple], size: int) -> Iterator[list[tuple]]:
    """Windows that hold these pieces end to end; a piece may be cut at a border."""
    window, room = [], size
    for key, start, ids, total in pieces:
        while ids:
            part, ids = ids[:room * ID_BYTES], ids[room * ID_BYTES:]
            window.append((key, start, part, total))
            start += len(part) // ID_BYTES
            room -= len(part) // ID_BYTES
            if not room:
                yield window
                window, room = [], size
    if window:
        yield window


def packer(size: int, last_round: bool):
    """A function over batches of pieces that gives each its sequence and its place there.

    Pieces of windows still open at the end get no sequence, but in the last round are joined to windows.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows = Windows(size)
        # Every task numbers its sequences in a range of its own; odd numbers are those of the last round.
        number = (TaskContext.get().partitionId() << 34) + last_round

        def rows(pieces: list[tuple]) -> list[tuple]:
            nonlocal number
            number += 2
            offsets = np.cumsum([0, *(len(piece[2]) // ID_BYTES for piece in pieces)]).tolist()
            return [(*piece, number, offset) for piece, offset in zip(pieces, offsets)]

        def frame(found: list[tuple]) -> pd.DataFrame:
            table = pd.DataFrame(found, columns=["key", "start", "ids", "doc_tokens", "sequence_id", "offset"])
            return table.astype({"sequence_id": "Int64", "offset": "Int64"})

        for batch in batches:
            found = []
            for piece in zip(batch["key"].tolist(), batch["start"].tolist(), batch["ids"], batch["doc_tokens"].tolist()):
                full = windows.place(piece, len(piece[2]) // ID_BYTES)
                if full:
                    found += rows(full)
            if found:
                yield frame(found)
        rest = windows.left()
        if last_round:
            for pieces in joined(rest, size):
                yield frame(rows(pieces))
        elif rest:
            yield frame([(*piece, None, None) for piece in rest])

    return pack


def pack_documents(docs: DataFrame, vocabulary_path: str, end_id: int, size: int = WINDOW, key: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """The pieces of all documents with their places in sequences of at most ``size`` tokens.

    A document's tokens are those of its text (none for null) and ``end_id``.
    Columns: ``key`` under its own name (any value, also null or repeated),
    ``start`` (the document's tokens before the piece), ``ids`` (little-endian
    32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` (the
    sequence's tokens before the piece). Each token is in exactly one piece. An
    empty table gives an empty one; other columns of ``docs`` are not carried.
    ``vocabulary_path`` must be readable on every executor.
    """
    stages = Stages(docs.sparkSession, "packing")
    end = packed([end_id])

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(vocabulary_path)
        for batch in batches:
            keys = iter(batch["key"].tolist())
            for texts in blocks(batch["text"]):
                found = []
                for ids in encoder.encode(texts):
                    name, ids = next(keys), ids + end
                    total = len(ids) // ID_BYTES
                    found += [(name, start, ids[start * ID_BYTES:(start + size) * ID_BYTES], total)
                              for start in range(0, total, size)]
                yield pd.DataFrame(found, columns=["key", "start", "ids", "doc_tokens"])

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return packer(size, False)(encoded(batches))

    # Keys travel as text, since pandas has no null among whole numbers.
    texts = docs.select(F.col(quoted(key)).cast("string").alias("key"), F.coalesce(F.col(quoted(text_column)), F.lit("")).alias("text"))
    placed = stages.write("placed", texts.mapInPandas(first, PIECE))
    left = placed.where("sequence_id is null")
    tasks = -(-left.count() // PIECES_PER_TASK) or 1
    again = left.repartition(tasks).mapInPandas(packer(size, True), PIECE)
    pieces = placed.where("sequence_id is not null").unionByName(again)
    return pieces.select(F.col("key").cast(docs.schema[key].dataType).alias(key), *pieces.columns[1:])
