"""Calibration and bid plans against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from bidscore.operators.isotonic import isotonic_fit
from bidscore.plans import pricing as P


def brute_force_fit(counts: list[tuple[int, int]]) -> list[float]:
    """For each place the highest, over all starts at or before it, of the lowest mean up to any end at or after it."""
    def mean(a, b):
        return Fraction(sum(c for c, _ in counts[a:b + 1]), sum(n for _, n in counts[a:b + 1]))
    places = range(len(counts))
    return [float(max(min(mean(a, b) for b in places[i:]) for a in places[:i + 1])) for i in places]


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_isotonic_fit_matches_brute_force(spark, partitions):
    draw = random.Random(3)
    runs = {name: [(draw.randint(0, n), n) for n in draw.choices(range(1, 6), k=size)]
            for name, size in [("a", 40), ("b", 1), ("c", 25)]}
    runs["falling"], runs["rising"] = [(5 - i, 5) for i in range(6)], [(i, 5) for i in range(6)]
    rows = [(name, i / 64, c, n) for name, counts in runs.items() for i, (c, n) in enumerate(counts)]
    draw.shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else a few rows make one range
    try:
        found = isotonic_fit(spark.createDataFrame(rows, "run_id string, probability double, pos long, cnt long")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == len(rows)
    by_run = {name: [r.calibrated for r in sorted(found, key=lambda r: r.probability) if r.run_id == name] for name in runs}
    assert by_run == {name: pytest.approx(brute_force_fit(counts)) for name, counts in runs.items()}


def test_calibrated_clicks_add_up(spark, odd_dir):
    rows = P.calibrate_run_probabilities(spark, odd_dir).collect()
    for run in {r.run_id for r in rows}:
        own = sorted((r for r in rows if r.run_id == run), key=lambda r: r.probability)
        assert sum(r.rows * r.calibrated for r in own) == pytest.approx(sum(r.clicks for r in own))
        assert all(a.calibrated <= b.calibrated for a, b in zip(own, own[1:]))
        assert len({r.probability for r in own}) == len(own)


@pytest.mark.parametrize("budget", [None, 7.5, 0.0])
def test_bids_follow_the_order_of_likely_clicks(spark, budget):
    draw = random.Random(5)
    rows = [(i, draw.choice([0.0, 0.25, 0.5, 1.0]), draw.choice([0.1, 0.2, 0.7])) for i in range(200)]
    found = P.plan_bids(spark.createDataFrame(rows, "request_id long, floor double, probability double").repartition(5), budget)
    spend, expected = 0.0, {}
    limit = sum(floor for _, floor, _ in rows) / 10 if budget is None else budget
    for i, floor, p in sorted(rows, key=lambda r: (-r[2], r[1], r[0])):
        spend += floor
        expected[i] = (spend, spend <= limit)
    assert {r.request_id: (r.spend, r.bid) for r in found.collect()} == expected


def test_no_requests_give_no_bids(spark):
    none = spark.createDataFrame([], "request_id long, floor double, probability double")
    assert P.plan_bids(none).count() == 0
