"""Phrases against plain counting. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from bidscore.llm import phrases
from bidscore.llm.phrases import Summary, collocations


def expected(rows, threshold, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", folded):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= threshold}
        scored = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and p in [q[i:i + len(p)] for i in range(len(q) - len(p) + 1)]
                   for q, b in frequent.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(12)] + ["New", "york", "CITY", "É", "中文", "a\x1cb", "\x85", "x\xa0y"]
    texts = []
    for i in range(300):
        text = "".join(draw.choice(words) + draw.choice([" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\x0b", "; "])
                       for _ in range(draw.randrange(0, 90)))
        texts.append((text + (" new york city hall" if i % 4 == 0 else ""), ["en", "de", None, "fr"][i % 4]))
    return texts + [(None, "en"), ("", "xx"), (" \t\n", None), ("only once here", "once"), ("go " * 40_000, "de"), texts[1]]


@pytest.mark.parametrize("small", [False, True])
def test_phrases_match_plain_counting(spark, rows, monkeypatch, small):
    if small:  # many buckets, blocks and flushes, on little text
        for name, value in [("BUCKET_BYTES", 1 << 12), ("BLOCK_BYTES", 500), ("SUMMARY_ENTRIES", 300),
                            ("COUNTED_PHRASES", 50), ("REMEMBERED_WORDS", 10), ("SPARE", 1)]:
            monkeypatch.setattr(phrases, name, value)
    docs = spark.createDataFrame([(t, lang, "clash", 1) for t, lang in rows],
                                 "text string, lang string, phrase string, f int").repartition(5)
    for threshold, top in ((10, 2000), (3, 7)):
        got = sorted(tuple(r) for r in collocations(docs, threshold, top).collect())
        assert got == expected(rows, threshold, top)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_summaries_keep_everything_frequent():
    draw = np.random.default_rng(2)
    values = np.concatenate([draw.integers(0, 10 ** 6, 30_000), np.repeat(np.arange(40), draw.integers(8, 60, 40))])
    draw.shuffle(values)
    threshold, truth = 10, Counter(values.tolist())
    summary = Summary(len(values) // threshold + 1)
    for part in np.array_split(values.astype("uint64"), 23):
        summary.merge(*np.unique(part, return_counts=True))
    assert summary.missed < threshold and len(summary.keys) <= summary.counters
    assert {v for v, n in truth.items() if n >= threshold} <= set(summary.frequent(threshold).tolist())
    for key, n in zip(summary.keys.tolist(), summary.counts.tolist()):
        assert n <= truth[key] <= n + summary.missed
