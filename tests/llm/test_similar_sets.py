"""Candidates for links: similar sets always share a signature, unlike ones are ruled out before their texts are read."""

import numpy as np

from bidscore.llm.similar_sets import (
    COUNT_SLOTS,
    best_partners,
    count_slot,
    likely,
    parity_sketch,
    signatures,
    unsettled,
)
from bidscore.storage import Stages
from corpus_pipeline import drop_near_copies


def elements(draw, size):
    return np.unique(draw.integers(0, 1 << 63, size, dtype="uint64"))


def test_similar_sets_share_a_signature_whatever_the_counts_are():
    draw = np.random.default_rng(1)
    counts = draw.integers(0, 3, COUNT_SLOTS)
    for size in [1, 4, 5, 9, 10, 45, 400] * 20:
        whole = elements(draw, size)
        part = np.sort(draw.permutation(whole)[:-(-4 * len(whole) // 5)])
        assert set(signatures(whole, counts).tolist()) & set(signatures(part, counts).tolist())


def test_a_passage_that_many_texts_quote_is_no_signature():
    draw = np.random.default_rng(2)
    passage, counts = elements(draw, 100), np.zeros(COUNT_SLOTS, dtype="int64")
    counts[count_slot(passage)] = 1000
    one, other = (np.union1d(passage, elements(draw, 100)) for _ in range(2))
    assert not set(signatures(one, counts).tolist()) & set(signatures(other, counts).tolist())


def test_sketches_tell_large_unlike_sets_apart(spark):
    draw = np.random.default_rng(3)
    base = elements(draw, 4000)
    sets = [base, np.union1d(base[200:], elements(draw, 300)), elements(draw, 4200)]  # the second has over 4,096 bits
    nodes = spark.createDataFrame([(i, len(s), parity_sketch(s).tolist()) for i, s in enumerate(sets)],
                                  "node long, size long, sketch array<long>")
    pairs = spark.createDataFrame([(0, 1), (0, 2), (1, 2)], "a long, b long")
    found = likely(pairs, nodes).collect()
    assert [(row.a, row.b) for row in found] == [(0, 1)]
    assert found[0].apart <= len(np.setxor1d(sets[0], sets[1]))


def test_sizes_rule_pairs_out_before_sketches_are_joined(spark):
    nodes = spark.createDataFrame([], "node long, size long, sketch array<long>")
    partners = best_partners(spark.createDataFrame([], "a long, b long"), nodes)
    plan = partners._jdf.queryExecution().analyzed().toString()
    # Plans name the last step first: the joins of the sketches come after a comparison of sizes.
    assert plan[:plan.rindex("greatest(")].count("Join Inner") == 2


def test_signatures_within_one_component_need_no_second_look(spark):
    shared = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (2, 3), (3, 1), (3, 4), (3, 3)], "signature long, node long")
    named = [spark.createDataFrame(rows, "node long, component long") for rows in (
        [(1, 1), (2, 1), (3, 3), (4, 4)], [(1, 1), (2, 1), (3, 1), (4, 4)])]
    stages = Stages(spark, "test_unsettled")
    first = unsettled(shared, named[0], stages, "first")
    assert {tuple(row) for row in first.select("signature", "low").collect()} == {(2, 1), (3, 1)}
    again, anew = (unsettled(rows, named[1], stages, name) for rows, name in ((first, "again"), (shared, "anew")))
    assert sorted(again.collect()) == sorted(anew.collect()) and again.count() == 3


def test_near_copies_are_dropped_without_a_shuffle_of_the_texts(spark):
    # Texts made up for the test; ids are repeated and missing on purpose.
    first, second = (" ".join(f"{name}{i}" for i in range(40)) for name in ("first", "second"))
    rows = [(3, first), (5, first), (5, second), (7, second + " more"), (8, first + " more"), (9, None), (None, first), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_near_copies(spark, docs, "")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    # Id 5 stands for the second text, so both rows of that id stay; the same goes for missing ids.
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([r for r in rows if r[0] not in (7, 8)], key=repr)
