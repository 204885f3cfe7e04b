"""Runs of repeated words against a search of every period. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidscore.llm.periodic_runs import Run, collapsed, find_runs, runs_by_text
from bidscore.llm.queries import repetition_report


def all_runs(words):
    """Every run, found by comparing the words at every distance."""
    line, found = np.array(words, dtype=object), {}
    for q in range(1, len(words) // 4 + 1):
        same = [False, *(line[q:] == line[:-q]).tolist(), False]
        starts = [i for i in range(len(same) - 1) if same[i + 1] and not same[i]]
        ends = [i for i in range(len(same) - 1) if same[i] and not same[i + 1]]
        for start, end in zip(starts, ends):
            if end + q - start >= max(6, 4 * q):
                found.setdefault((start, end + q), q)
    return sorted(Run(start, end - start, q) for (start, end), q in found.items())


def repetitive(draw):
    """Words with runs of all kinds: nested, overlapping, cut off and next to each other."""
    letters, words = draw.choice([1, 2, 3, 5, 50]), []
    for _ in range(draw.randrange(7)):
        part = [f"w{draw.randrange(letters)}" for _ in range(draw.choice([1, 2, 3, 4, 7, 8, 9, 16, 17, 40, 130]))]
        if draw.random() < 0.5:
            part = part * draw.randrange(1, 6) + [f"w{draw.randrange(letters)}"]
        if draw.random() < 0.3:
            part = ["w0"] * draw.randrange(60) + part
        words += (part * draw.randrange(1, 9))[:draw.randrange(1, 3000)]
    return words


@pytest.mark.parametrize("seed", range(60))
def test_runs_match_a_search_of_every_period(seed):
    draw = random.Random(seed)
    texts = [repetitive(draw) for _ in range(draw.randrange(1, 6))]
    for words, (split, runs) in zip(texts, runs_by_text([" ".join(words) for words in texts])):
        assert [w.decode() for w in split] == words and runs == all_runs(words)


def test_collapsed_text_keeps_one_period_of_each_run():
    words = b"say it it it it it it again a b a b a b a b end".split()
    ((_, runs),) = runs_by_text([b" ".join(words).decode()])
    assert runs == [Run(1, 6, 1), Run(8, 8, 2)] and collapsed(words, runs) == "say it again a b end"


def test_report_on_odd_texts(spark):
    texts = [None, "", " \n\t", "one", "go " * 70_000, "a b c d " * 3, "x\x85 x\x85\x0bx\x85 x\x85 x\x85 x\x85", "É É É É É É b b b b b b",
             "p q " * 4 + "z " + "r s t " * 4]
    docs = spark.createDataFrame([(i, t, 7, "clash") for i, t in enumerate(texts + texts[4:5])],
                                 "doc_id long, text string, start int, runs string").repartition(3)
    rows = {r.doc_id: r for r in repetition_report(docs).collect()}
    for i, text in enumerate(texts + texts[4:5]):
        words = (text or "").encode().split()
        runs = [Run(0, 70_000, 1)] if len(words) == 70_000 else all_runs(words) if words else []
        best = max(runs, key=lambda r: (Fraction(r.length, r.period), -r.start, -r.period), default=None)
        listed = "".join(f"{r.start},{r.length},{r.period}\n" for r in runs)
        row = rows[i]
        assert row.n_runs == len(runs) and row.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest(), i
        assert (row.start, row.length, row.period) == (tuple(best) if best else (None,) * 3)
        assert row.exponent_milli == (1000 * best.length // best.period if best else None)
        assert row.collapsed_sha256 == hashlib.sha256(collapsed(words, runs).encode()).hexdigest()
    assert repetition_report(docs.limit(0)).count() == 0
    assert docs.select(find_runs(F.lit(None).cast("string")).alias("f")).where("size(f.runs) = 0 and f.collapsed = ''").count() == docs.count()
