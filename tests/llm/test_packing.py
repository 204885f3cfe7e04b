"""Packing: every token lies in exactly one piece, sequences have no gaps, and the sum-of-squares rule is followed.
All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from bidscore.llm import packing
from bidscore.llm.packing import Windows, joined, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DDL = "doc_id long, text string, start string, ids int, key string"
ODD = [None, "", " \n", "one", "one", "Σας ΣΑΣ İi ǅ ﬁ é   中文 \x1c<|endoftext|>x", "word " * 70_000, "a b c\x85d"]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(5)
    texts = ODD + [" ".join(draw.choices(["alpha", "beta's", "gamma", "12", "..."], k=draw.randrange(1, 900)))
                   for _ in range(150)]
    rows = [(i, text, "s", 1, "k") for i, text in enumerate(texts)] + [(None, "no id", None, None, None), (2 ** 60 + 1, "x", "", 0, "")]
    return spark.createDataFrame(rows, DDL).repartition(6)


@pytest.mark.parametrize("per_task", [packing.PIECES_PER_TASK, 20])
def test_every_token_is_packed_once(docs, monkeypatch, per_task):
    monkeypatch.setattr(packing, "PIECES_PER_TASK", per_task)
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pieces = pack_documents(docs, PATH, 2).collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        of_doc[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.doc_tokens))
        of_sequence[p.sequence_id].append((p.offset, len(p.ids) // 4))
    rows = docs.collect()
    assert of_doc.keys() == {r.doc_id for r in rows}
    for r in rows:
        want = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
        parts = sorted(of_doc[r.doc_id])
        assert [i for _, ids, _ in parts for i in ids] == want and {n for *_, n in parts} == {len(want)}
        assert [start for start, *_ in parts] == [sum(len(ids) for _, ids, _ in parts[:i]) for i in range(len(parts))]
    totals = []
    for places in of_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        totals.append(sum(n for _, n in places))
    assert max(totals) <= 4096
    if per_task > 1000:
        assert sum(n < 4096 for n in totals) <= 1


def test_no_documents(docs):
    assert pack_documents(docs.limit(0), PATH, 2).collect() == []


def test_windows_take_the_level_with_the_fewest_squares():
    size, draw = 24, random.Random(1)
    windows, levels = Windows(size), Counter()
    for i in range(2000):
        length = draw.choice([3, 5, 7, 8, 11, 17, 24])
        before = sum(n * n for n in levels.values())
        choices = {}
        for level in [0] + [h for h in levels if levels[h] and h + length <= size]:
            after = levels.copy()
            after[level] -= 1
            after[level + length] += 1
            after[0] = after[size] = 0
            choices[level] = sum(n * n for n in after.values())
        full = windows.place((i,), length)
        now = Counter({h: int(n) for h, n in enumerate(windows.count) if n})
        assert sum(n * n for n in now.values()) == min(choices.values()), (before, choices)
        assert (full is not None) == (sum(now.values()) <= sum(levels.values()) - 1 or length == size)
        levels = now


def test_joined_windows_hold_all_ids():
    pieces = [("a", 8, bytes(range(20)), 13), ("b", 0, bytes(range(12)), 3)]
    windows = list(joined(pieces, 3))
    assert [[(k, start, len(ids) // 4) for k, start, ids, _ in w] for w in windows] == [
        [("a", 8, 3)], [("a", 11, 2), ("b", 0, 1)], [("b", 1, 2)]]
