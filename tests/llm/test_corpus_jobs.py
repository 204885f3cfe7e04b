"""The corpus operators on small tables against brute-force versions. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bidscore.llm import bpe_codec, language_model, licences, token_counts
from bidscore.llm.balanced_shards import balanced_shards
from bidscore.llm.byte_pairs import BytePairs
from bidscore.llm.exact_copies import mark_exact_copies
from bidscore.llm.language_divergence import References, judge_by_language, language_counts, repeated_words
from bidscore.llm.language_model import score_texts
from bidscore.llm.severity import FIT_TASKS, SeverityModel, fit_severity, severity, severity_model
from bidscore.llm.similar_sets import similar_components
from bidscore.llm.source_mixing import mix_sources
from bidscore.storage import Stages, materialize

SCHEMA = "doc_id long, text string, lang string, source string, kept string, shard string"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ter", "un") for b in ("so", "ra", "ve", "d", "po", "x")]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, empty, null and very long texts, a repeated row, a null id, and clashing column names."""
    base, long = prose(1, 300), prose(2, 60_000)
    texts = [base, base, base + " end", "other " + base, prose(3, 40), None, "", " \n", "one two", "one two", long,
             long, long + "!", "Ünïcode ß 中文 \x1c", prose(4, 200)]
    rows = [(i, text, "en", "web" if i % 3 else None, "mine", "theirs") for i, text in enumerate(texts)]
    rows += [rows[4], (None, prose(3, 40), None, "books", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_exact_copies_match_equal_texts(docs):
    groups = defaultdict(list)
    for row in docs.collect():
        groups[row.text or ""].append(row.doc_id)
    marked = mark_exact_copies(docs).collect()
    assert len(marked) == docs.count()
    for row in marked:
        same = groups[row.text or ""]
        assert row.group_size == len(same) and row.keep_id == max((i for i in same if i is not None), default=None)
    assert sum(row.kept for row in marked) == len(groups)


def test_near_copies_match_all_pairs(docs):
    sets = {}
    for row in docs.where("doc_id is not null").collect():
        words = (row.text or "").encode().lower().split()
        sets[row.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    name = {i: i for i in sets}
    for _ in sets:
        for a, one in sets.items():
            for b, other in sets.items():
                if one and other and 100 * len(one & other) >= 80 * len(one | other):
                    name[a] = min(name[a], name[b])
    found = similar_components(docs).where("doc_id is not null").distinct().collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), name[i]) for i, s in sets.items()}


def test_shards_are_even_gapless_and_keep_copies_together(docs):
    rows = balanced_shards(docs, 3).collect()
    by_shard, of_text = defaultdict(list), defaultdict(set)
    for row in rows:
        by_shard[row.shard].append(row.slot)
        of_text[row.text or ""].add(row.shard)
        assert row["size"] == len((row.text or "").encode()) + 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert all(len(shards) == 1 for shards in of_text.values())


def test_mixing_reaches_the_target_shares(spark):
    many = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit("abcdefghi").alias("text"),
        F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 == 1, None).otherwise("large").alias("source"))
    weights = spark.createDataFrame([("small", 1.0), ("large", 1.0)], "source string, weight double")
    mixed = mix_sources(many, weights)
    counts = {row.source: row["count"] for row in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"small", "large"}
    assert all(abs(n - 2000) < 300 for n in counts.values())
    assert sorted(mixed.select("doc_id", "copy").collect()) == sorted(mix_sources(many, weights).select("doc_id", "copy").collect())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_match_the_library(name, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    draw = random.Random(7)
    parts = [*"ab' \n\t1,.!é ΣİßA中½\x1c\x85", "'re", "<|endoftext|>", "  ", "don't", "é"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(3000)]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    if name.startswith("byte"):
        machine = token_counts.transducer(path)
        counts = [sum(1 if i % 2 else machine.count(part) for i, part in enumerate(machine.vocabulary.split_special(t)))
                  for t in texts]
        assert counts == [len(e.ids) for e in expected]
        return
    vocabulary = BytePairs(path)
    lexicon = tmp_path / "lexicon.bin"
    lexicon.write_bytes(bpe_codec.to_bytes(bpe_codec.build({w: vocabulary.ids(w) for w in ("don", "a", "ab", "é", "b")})))
    coded = bpe_codec.Codec(path, str(lexicon)).code(texts)
    library = Tokenizer.from_file(path)
    for (ids, decoded), e in zip(coded, expected):
        assert ids == bpe_codec.packed(e.ids)
        assert decoded == library.decode(e.ids, skip_special_tokens=False)


def test_long_texts_are_counted_in_chunks(monkeypatch):
    machine = token_counts.transducer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = prose(5, 500) + "\n\n  'll x" * 20
    whole = machine.count(text)
    for size in (1, 7, 64):
        monkeypatch.setattr(token_counts, "CHUNK_CHARS", size)
        assert machine.count(text) == whole


def test_licence_rules_find_their_own_sentences():
    rules = licences.LicenceRules()
    for name, ids in licences.RULES:
        text = "A heading\n" + "\n".join(licences.SENTENCES[i] for i in ids)
        assert rules.licences(rules.sentence_ids(text)) == [name]
    assert rules.sentence_ids("The licence plate was free of charge.") == []


@pytest.mark.parametrize(("text", "expected"), [
    ("x = 1  # Licensed under the MIT License\nimport os", ["MIT"]),
    ("Copyright 2020 Foo Inc, all rights reserved.", ["all-rights-reserved"]),
    ("# Licensed under the Apache License,\n# Version 2.0 (the \"License\"); you may not", ["Apache-2.0"]),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
     "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
     "option) any later version.", ["LGPL-2.1-or-later"]),
    ("This work is licensed under the GNU General Public License, version 3 or later", ["GPL-3.0-or-later"]),
    ("// SPDX-License-Identifier: MIT\nint main()", ["MIT"]),
    ("This file is not licensed under the MIT License.", []),
    ("Copyright 2020 Foo Inc. All rights reserved. Licensed under the MIT License.", ["MIT"]),
])
def test_licences_are_found_inside_lines(text, expected):
    rules = licences.LicenceRules()
    assert rules.licences(rules.sentence_ids(text)) == expected


def test_replaced_licence_tables_are_searched(spark):
    rules = licences.LicenceRules({"ours": "Only for members of the club"}, [("club", ["ours"])])
    table = spark.createDataFrame([("Fonts: only for members of the club.",), ("For all",), (None,), ("",)], "text string")
    found = table.select(licences.scan_licences(F.col("text"), rules).alias("found")).collect()
    assert [(r.found.sentences, r.found.licences) for r in found] == [(["ours"], ["club"]), ([], []), ([], []), ([], [])]


def test_severity_finds_held_out_toxic_texts(spark):
    rows = [(i, prose(i, 60) + (" vile wretch" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    # The documents have a column of their own with the name of the labels'.
    own = table.where("doc_id < 200").withColumn("toxic", F.lit("mine"))
    model = severity_model(own, table.drop("text"))
    wrong = table.where("doc_id >= 200").where((severity(F.col("text"), model) >= 0.5) != (F.col("toxic") == 1))
    assert wrong.count() == 0
    assert SeverityModel({}, [-700.0]).expected("vile") < 1e-9


def test_severity_passes_take_few_tasks_however_the_sample_lies(spark):
    rows = [((["vile"] if i % 2 else []) + ["a", "b"][: 1 + i % 3], i % 2) for i in range(60)]
    graded = spark.createDataFrame(rows, "words array<string>, grade int").repartition(12)
    sc, group = spark.sparkContext, "severity passes"
    sc.setJobGroup(group, group)
    try:
        fit_severity(materialize(graded))
        tracker = sc.statusTracker()
        stages = {i for job in tracker.getJobIdsForGroup(group) for i in tracker.getJobInfo(job).stageIds}
        tasks = [found.numTasks for found in map(tracker.getStageInfo, stages) if found]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(tasks) > 20
    assert sorted(tasks)[len(tasks) * 3 // 4] <= FIT_TASKS


def test_scores_match_exact_unigram_counts(docs):
    rows = score_texts(docs, F.coalesce(F.col("doc_id") % 4 == 1, F.lit(False))).collect()
    assert len(rows) == docs.count()
    assert all(row.n_known <= row.n_tokens and row.score < 0 for row in rows)
    texts = {row.doc_id: (row.text or "").encode().lower().split() for row in docs.collect()}
    assert all(row.n_tokens == len(texts[row.doc_id]) + 1 for row in rows)


@pytest.mark.parametrize(("filter_bytes", "frequent_words"), [(8, 1 << 18), (8, 5), (1 << 16, 5)])
def test_scores_know_every_word_and_bigram(docs, monkeypatch, filter_bytes, frequent_words):
    monkeypatch.setattr(language_model, "FILTER_BYTES", filter_bytes)
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent_words)
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 100_000)
    texts = [(row.doc_id, ["</s>", *(row.text or "").encode().lower().split(), "</s>"])
             for row in docs.where("doc_id < 10 or doc_id > 12").collect()]
    pairs = Counter(pair for i, text in texts if i % 4 != 1 for pair in zip(text, text[1:]))
    words = Counter(word for i, text in texts if i % 4 != 1 for word in text[1:])
    tokens, once = words.total(), sum(n == 1 for n in pairs.values())
    unseen = (once + 1) / (tokens + 1)
    expected = {i: sum(math.log10(unseen * (words[b] + 1) / (tokens + len(words) + 1)
                                  + (1 - unseen) * pairs[a, b] / max(words[a], 1)) for a, b in zip(text, text[1:]))
                for i, text in texts}
    rows = score_texts(docs.where("doc_id < 10 or doc_id > 12"), F.col("doc_id") % 4 == 1).collect()
    # A filter rounds its counts, bigrams' by a factor of up to 1.5; one too small for any n-gram leaves all exact.
    near = {"rel": 1e-6} if filter_bytes == 8 else {"rel": 0.05, "abs": math.log10(1.5)}
    assert {row.doc_id: row.score for row in rows} == pytest.approx(expected, **near)


def test_language_model_keeps_only_what_its_scores_read(docs, monkeypatch):
    made = []
    monkeypatch.setattr(language_model, "Stages", lambda *args: made.append(Stages(*args)) or made[0])
    monkeypatch.setattr(language_model, "FILTER_BYTES", 8)
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 10_000)
    scores = score_texts(docs, F.lit(False))
    assert "counts" not in made[0].written
    assert [p.name for p in Path(made[0].written["scored"].removeprefix("file:")).glob("turn=*")] == ["turn=-1"]
    assert scores.count() == docs.count()


def test_junk_is_far_from_every_language(spark):
    rows = [(i, "en", prose(i, 300)) for i in range(40)] + [(40, None, "#### 0101 %%% " * 100), (41, "en", None)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    judged = judge_by_language(table, References.learned(table.select("lang", "text"))).collect()
    assert [row.doc_id for row in judged if not row.near_a_language] == [40]
    assert repeated_words(b"a b c x a b c".split()) == 6


@pytest.mark.parametrize("languages", [(None, None), ("en", "empty")])
def test_languages_without_text_give_no_reference(spark, languages):
    rows = [(i, languages[0], prose(i, 300)) for i in range(5)] + [(5, languages[1], ""), (6, None, "#### 0101 %%% " * 100)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    references = References.learned(table.select("lang", "text"))
    assert references.languages == [lang for lang in languages[:1] if lang]
    far = [row.doc_id for row in judge_by_language(table, references).collect() if not row.near_a_language]
    assert far == ([6] if references.languages else [])


def test_quality_counts_match_plain_python(docs):
    table = docs.select("doc_id", "lang", "text").unionByName(docs.sparkSession.createDataFrame(
        [(90, "en", "a # b\na # b\n\n \na # b\n<x> | y\ta # b")], "doc_id long, lang string, text string"))
    texts = [row.text or "" for row in table.collect()]
    expected = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        expected.append((len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), len(again)))
    judged = judge_by_language(table, References.learned(table.select("lang", "text"))).collect()
    assert sorted((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in judged) == sorted(expected)


def test_references_do_not_depend_on_partitions(spark):
    table = spark.createDataFrame([("en", f"once {word}") for word in WORDS], "lang string, text string")
    found = [{(r.word, r.n) for r in language_counts(table.repartition(n)).collect()} for n in (1, len(WORDS))]
    assert ("once", len(WORDS)) in found[0] and found[0] == found[1]


def test_every_language_has_a_reference(spark):
    rows = [(f"l{i}", " ".join(f"{word}{i}" for word in prose(i, 150).split())) for i in range(70)]
    table = spark.createDataFrame(rows, "lang string, text string")
    judged = judge_by_language(table, References.learned(table)).collect()
    assert all(row.near_a_language and row.nearest_language == row.lang for row in judged)


def test_empty_tables_give_empty_results(docs):
    none = docs.where("doc_id = -5")
    for result in (mark_exact_copies(none), similar_components(none), balanced_shards(none, 3), mix_sources(none),
                   score_texts(none, F.lit(False))):
        assert result.count() == 0
