"""N-gram counts, rounded to a logarithmic scale, in a Bloom filter of fixed size.

A count of level q is stored as the q entries (n-gram, 1) to (n-gram, q). To read
it, levels are probed upwards until one is missing. A false hit can only raise a
count, and raising it by several levels takes as many false hits in a row.
"""

from __future__ import annotations

import numpy as np

from bidscore.llm.word_hashes import mixed

PROBES = 3


def level_of(counts: np.ndarray, steps: int) -> np.ndarray:
    """1 for a count of 1, and ``steps`` more for each doubling."""
    return 1 + np.floor(np.log2(counts) * steps + 1e-9).astype("int64")


def count_at(levels: np.ndarray, steps: int) -> np.ndarray:
    """The middle of the counts that share a level; 0 for level 0."""
    low, high = np.ceil(2 ** ((levels - 1) / steps)), np.ceil(2 ** (levels / steps)) - 1
    return np.where(levels > 0, np.sqrt(low * np.maximum(high, low)), 0)


class BloomCounts:
    """A filter in ``parts`` equal parts; an n-gram's key names its part."""

    def __init__(self, bits: np.ndarray, parts: int, steps: int):
        self.bits, self.parts, self.steps = bits, parts, steps
        self.part_bits = 8 * len(bits) // parts

    def places(self, keys: np.ndarray, level: np.ndarray | int) -> np.ndarray:
        """(probe, key) -> bit."""
        start = part_of(keys, self.parts).astype("int64") * self.part_bits
        first = mixed(keys + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, "uint64"))
        step = (first >> np.uint64(33)) | np.uint64(1)
        return np.stack([start + ((first + np.uint64(i) * step) % np.uint64(self.part_bits)).astype("int64")
                         for i in range(PROBES)])

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        levels = level_of(counts, self.steps)
        for level in range(1, int(levels.max(initial=0)) + 1):
            at = self.places(keys[levels >= level], level).ravel()
            np.bitwise_or.at(self.bits, at >> 3, (1 << (at & 7)).astype("uint8"))

    def counts(self, keys: np.ndarray) -> np.ndarray:
        levels = np.zeros(len(keys), dtype="int64")
        on = np.arange(len(keys))
        level = 0
        while len(on):
            level += 1
            at = self.places(keys[on], level)
            on = on[((self.bits[at >> 3] >> (at & 7).astype("uint8")) & 1).all(0)]
            levels[on] = level
        return count_at(levels, self.steps)


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return (keys >> np.uint64(20)) % np.uint64(parts)
