"""Find stretches of text in which the same few words repeat over and over, whatever the length of the repeated part.

A run is a longest possible stretch of words with a period q: words q apart are
equal. Comparing the text with itself at every possible shift would take
quadratic time. Instead, for each scale s = 4, 8, 16, ... a few positions are
chosen by the hashes of the s words that follow them: a position is chosen if it
or the one s further on has the smallest hash of all s + 1 in between. The choice
depends on 2 s words of context only, so where a passage repeats, the same places
in it are chosen. Two successive chosen positions with equal context, s to
2 s - 1 words apart, propose their distance as a period, and comparing words to
both sides gives the run's exact extent.

Every run of at least four periods is proposed that way, provided that some
position in each of its stretches may be chosen at all. Within stretches that
repeat one to three words every position would be, so hashes there are left out.
Runs of those periods are found by comparing neighbouring words directly.

Many documents are searched at once as one array of word numbers, with a number
of its own after each document, so no run crosses a border.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from bidscore.llm.bpe_codec import blocks

SHORT_PERIODS = (1, 2, 3)
FIRST_SCALE = 4
LEAST_PERIODS = 4
LEAST_WORDS = 6


class Run(NamedTuple):
    start: int
    length: int
    period: int


def paired(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of pairs of hashes."""
    value = (first ^ (first >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + second
    value = (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(32))


def stretches(line: np.ndarray, period: int, least: int) -> Iterator[tuple[int, int]]:
    """Start and end of every longest stretch of ``least`` words or more with this period."""
    same = np.r_[False, line[period:] == line[:-period], False]
    starts, ends = np.flatnonzero(same[1:] & ~same[:-1]), np.flatnonzero(~same[1:] & same[:-1])
    long = ends - starts + period >= least
    yield from zip(starts[long].tolist(), (ends[long] + period).tolist())


def smallest_ahead(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each value and the ``span`` - 1 after it, for all that have so many. ``span`` is 2 ** k + 1."""
    width = 1
    while 2 * width < span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:-1], values[1:]) if width + 1 == span else values


def chosen(hashes: np.ndarray, scale: int) -> np.ndarray:
    """Positions chosen at this scale. Hashes of stretches left out are the largest number."""
    if len(hashes) <= scale:
        return np.zeros(0, "int64")
    least = smallest_ahead(hashes, scale + 1)
    ends = (hashes[:len(least)] == least) | (hashes[scale:scale + len(least)] == least)
    return np.flatnonzero(ends & (least < np.iinfo("uint64").max))


def extent(line: np.ndarray, position: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``position`` with this period. Looks twice as far at each step."""
    end, step = position, 64
    while True:
        there = line[end + period:end + period + step]
        differs = np.flatnonzero(line[end:end + len(there)] != there)
        if len(differs) or not len(there):
            end += int(differs[0]) if len(differs) else 0
            break
        end, step = end + len(there), 2 * step
    start, step = position, 64
    while start:
        low = max(0, start - step)
        differs = np.flatnonzero(line[low:start] != line[low + period:start + period])
        if len(differs):
            start = low + int(differs[-1]) + 1
            break
        start, step = low, 2 * step
    return start, end + period


def periodic_runs(line: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[Run]:
    """All runs of ``LEAST_PERIODS`` periods and ``LEAST_WORDS`` words or more, by start and period.

    ``line`` holds the word numbers of documents from ``starts`` to ``ends``; what lies between them occurs once.
    """
    found: dict[tuple[int, int], int] = {}  # the smallest period of each extent

    def keep(start: int, end: int, period: int) -> None:
        if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
            found[start, end] = min(period, found.get((start, end), period))

    shorts = []
    for period in SHORT_PERIODS:
        if len(line) > period:
            for start, end in stretches(line, period, 3 * period + 1):
                keep(start, end, period)
                shorts.append((start, end, period))
    short = np.array(shorts, "int64").reshape(-1, 3)

    hashes = paired(line.astype("uint64"), np.uint64(1))
    scale, places = 1, np.arange(len(line))  # the positions of documents long enough for the scale
    while True:
        if scale >= FIRST_SCALE:
            lengths = ends - starts
            some = lengths >= LEAST_PERIODS * scale
            if not some.any():
                break
            if not some.all():
                starts, ends = starts[some], ends[some]
                inside = np.zeros(len(line) + 1, "int32")
                np.add.at(inside, starts, 1)
                np.add.at(inside, ends + 1, -1)  # with the number that follows the document
                left = np.cumsum(inside[:-1])[places[:len(hashes)]] > 0
                places, hashes = places[:len(hashes)][left], hashes[left]
            short = short[short[:, 1] - short[:, 0] >= scale]
            low = short[3 * short[:, 2] <= scale]
            change = np.zeros(len(line) + 1, "int32")  # in how many short-period stretches the words that follow lie
            np.add.at(change, low[:, 0], 1)
            np.add.at(change, low[:, 1] - scale + 1, -1)
            usable = np.where(np.cumsum(change[:-1])[places[:len(hashes)]] > 0, np.iinfo("uint64").max, hashes)
            picked = chosen(usable, scale)
            longer = paired(hashes[:-scale], hashes[scale:]) if len(hashes) > scale else hashes[:0]
            picked = picked[picked < len(longer)]
            order = picked[np.argsort(longer[picked], kind="stable")]
            first, second = places[order[:-1]], places[order[1:]]
            equal = (longer[order[:-1]] == longer[order[1:]]) & (second - first >= scale) & (second - first < 2 * scale)
            known: dict[int, int] = {}  # up to where runs of each period are known
            for position, period in sorted(zip(first[equal].tolist(), (second - first)[equal].tolist())):
                if position >= known.get(period, 0):
                    start, end = extent(line, position, period)
                    known[period] = end - period
                    keep(start, end, period)
            hashes = longer
        else:
            hashes = paired(hashes[:-scale], hashes[scale:]) if len(hashes) > scale else hashes[:0]
        scale *= 2
    return sorted(Run(start, end - start, period) for (start, end), period in found.items())


def runs_by_text(texts: list[str]) -> Iterator[tuple[list[bytes], list[Run]]]:
    """The words of each text, as UTF-8, and its runs, numbered from the text's first word."""
    split = [text.encode().split() for text in texts]
    numbers: dict[bytes, int] = {}
    line, starts, ends = [], [], []
    for i, words in enumerate(split):
        starts.append(len(line))
        line += [numbers.setdefault(word, len(numbers)) for word in words]
        ends.append(len(line))
        line.append(-1 - i)
    found = periodic_runs(np.array(line, "int64"), np.array(starts), np.array(ends))
    at = 0
    for words, start, end in zip(split, starts, ends):
        own = []
        while at < len(found) and found[at].start < end:
            own.append(Run(found[at].start - start, found[at].length, found[at].period))
            at += 1
        yield words, own


def collapsed(words: list[bytes], runs: list[Run]) -> str:
    """The words that are left when each run keeps its first period only, joined by blanks."""
    repeated = np.zeros(len(words) + 1, "int64")
    for start, length, period in runs:
        repeated[start + period] += 1
        repeated[start + length] -= 1
    gone = np.cumsum(repeated) > 0
    return b" ".join([word for word, drop in zip(words, gone.tolist()) if not drop]).decode()


RUNS = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def find_runs(text: Column) -> Column:
    """A struct of a text's ``runs``, by start and period, and the text ``collapsed`` to one period of each.

    Words are what white space (space, tab, line breaks) separates. A run has
    four periods and six words or more. A null or empty text has no runs and
    collapses to an empty one.
    """

    @F.pandas_udf(RUNS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [([run._asdict() for run in runs], collapsed(words, runs))
                     for block in blocks(batch) for words, runs in runs_by_text(block)]
            yield pd.DataFrame(found, columns=["runs", "collapsed"])

    return search(F.coalesce(text, F.lit("")))
