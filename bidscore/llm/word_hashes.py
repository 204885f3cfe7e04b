"""Words and runs of words as 64-bit numbers, the same in every process.

Words are runs without ASCII white space, with A-Z in lower case. A word's number
is a polynomial of its bytes. It is read off running sums over the whole text, so
no word is ever taken out of the text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE, INVERSE = 0xD6E8FEB86659FD93, pow(0xD6E8FEB86659FD93, -1, 1 << 64)
PIECE_BYTES = 1 << 20

#: A random number for each byte; capitals have those of their small letters.
BYTES = np.random.default_rng(5).integers(0, 1 << 63, 256, dtype="uint64") | np.uint64(1)
BYTES[65:91] = BYTES[97:123]
BLANK = np.isin(np.arange(256), [*range(9, 14), 32])


@lru_cache(4)
def powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(count, base, dtype="uint64")], dtype="uint64")


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers over the whole range, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(BASE)
    return values ^ (values >> np.uint64(32))


def hashes_in_piece(piece: bytes) -> np.ndarray:
    raw = np.frombuffer(piece, "uint8")
    edges = np.flatnonzero(np.diff(BLANK[raw], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    # A piece is longer than usual only where a single word is.
    count = max(2 * PIECE_BYTES, 1 << len(raw).bit_length())
    sums = np.zeros(len(raw) + 1, dtype="uint64")
    np.cumsum(BYTES[raw] * powers(BASE, count)[:len(raw)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, count)[starts])


def word_hashes(text: str) -> np.ndarray:
    """The number of every word of a text, in order."""
    raw = text.encode()
    if len(raw) <= PIECE_BYTES:
        return hashes_in_piece(raw)
    found, start = [], 0
    while start < len(raw):
        end = start + PIECE_BYTES
        while end < len(raw) and not BLANK[raw[end]]:
            end += 1
        found.append(hashes_in_piece(raw[start:end]))
        start = end
    return np.concatenate(found)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The number of every run of ``length`` successive words."""
    last = len(words) - length + 1
    runs = words[:last].copy()
    for shift in range(1, length):
        runs *= np.uint64(BASE)
        runs += words[shift:last + shift]
    return mixed(mixed(runs))
