"""A compact lexicon: a minimal acyclic transducer from words to token ids.

Words are added in sorted order, and states with the same continuations are
merged as soon as they are complete, so endings are shared. Every transition
holds the number of words that sort before it under its state; their sum along a
word's path is the word's number, which points to its ids. All of it is a
handful of flat arrays, saved to one file that readers map into memory.
"""

from __future__ import annotations

import numpy as np

PARTS = ("keys", "targets", "skipped", "final", "starts", "ids")


def build(entries: dict[str, list[int]]) -> dict[str, np.ndarray]:
    """The arrays of a lexicon with these words (none empty) and ids."""
    known: dict[tuple, int] = {}
    nodes: list[tuple[bool, dict[str, int]]] = []
    words: list[int] = []  # words that can be completed from each node

    def close(ends: bool, arcs: dict[str, int]) -> int:
        same = (ends, *arcs.items())
        if same not in known:
            known[same] = len(nodes)
            nodes.append((ends, arcs))
            words.append(ends + sum(words[target] for target in arcs.values()))
        return known[same]

    path: list[tuple[str, list]] = [("", [False, {}])]  # the states of the latest word, not yet closed

    def close_below(depth: int) -> None:
        while len(path) > depth + 1:
            char, (ends, arcs) = path.pop()
            path[-1][1][1][char] = close(ends, arcs)

    before = ""
    ordered = sorted(entries)
    for word in ordered:
        shared = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
        close_below(shared)
        path.extend((char, [False, {}]) for char in word[shared:])
        path[-1][1][0] = True
        before = word
    close_below(0)
    root = close(*path[0][1])
    arcs = []
    for node, (ends, out) in enumerate(nodes):
        skipped = int(ends)
        for char, target in out.items():
            arcs.append(((node << 21) | ord(char), target, skipped))
            skipped += words[target]
    arcs.sort()
    keys, targets, skipped = (np.array(column, dtype="int64") for column in (zip(*arcs) if arcs else ((), (), ())))
    ids = [entries[word] for word in ordered]
    return {
        "keys": keys, "targets": targets, "skipped": skipped,
        "final": np.array([ends for ends, _ in nodes] + [root], dtype="int64"),
        "starts": np.cumsum([0, *map(len, ids)], dtype="int64"),
        "ids": np.array([i for each in ids for i in each], dtype="int64"),
    }


def to_bytes(parts: dict[str, np.ndarray]) -> bytes:
    lengths = np.array([len(parts[name]) for name in PARTS], dtype="int64")
    return b"".join([lengths.tobytes(), *(parts[name].tobytes() for name in PARTS)])


class WordLexicon:
    """Looks words up in a saved lexicon, many at a time."""

    def __init__(self, path: str):
        flat = np.memmap(path, dtype="int64", mode="r")
        ends = np.cumsum([len(PARTS), *flat[:len(PARTS)]])
        self.__dict__.update({name: flat[ends[i]:ends[i + 1]] for i, name in enumerate(PARTS)})

    def numbers(self, words: list[str]) -> np.ndarray:
        """Each word's number, or -1 if the lexicon lacks it. Words must not be empty."""
        if not len(self.keys) or not words:
            return np.full(len(words), -1)
        lengths = np.fromiter(map(len, words), "int64", len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "uint32").astype("int64")
        first = np.cumsum(lengths) - lengths
        state = np.full(len(words), self.final[-1])
        number = np.zeros(len(words), dtype="int64")
        on = np.arange(len(words))  # words still on a path
        for place in range(int(lengths.max())):
            on = on[lengths[on] > place]
            wanted = (state[on] << 21) | letters[first[on] + place]
            arc = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            hit = self.keys[arc] == wanted
            state[on[~hit]] = -1
            on, arc = on[hit], arc[hit]
            number[on] += self.skipped[arc]
            state[on] = self.targets[arc]
        found = (state >= 0) & (self.final[state] > 0)
        return np.where(found, number, -1)

    def ids_of(self, number: int) -> list[int]:
        return self.ids[self.starts[number]:self.starts[number + 1]].tolist()
