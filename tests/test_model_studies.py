"""Retraining, day-by-day backtests, ablation, and how training rows are dealt out. Rows are taken from the test tables."""

from __future__ import annotations

import datetime as dt

import pytest

from bidscore import versions
from bidscore.operators import models as MD
from bidscore.operators import sampling
from bidscore.operators.layout import by_request
from bidscore.operators.segments import quality_by_segment
from bidscore.plans import evaluation as EV
from bidscore.plans import training as T
from tests.compare import assert_same

SMALL = MD.ForestParams(num_trees=5, max_depth=4)


@pytest.fixture(scope="module")
def requests(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/bid_requests.parquet")


def forest(model):
    return MD.classifier(model).toDebugString


def test_a_stopped_save_leaves_the_saved_model(spark, requests, tmp_path, monkeypatch):
    models = str(tmp_path / "models")
    train = T.labelled_split(requests)[0]
    MD.save(T.fit_forest(train, SMALL), models, "clicks")
    before = forest(MD.load(models, "clicks"))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(versions, "publish", stop)
        MD.save(T.fit_forest(train, MD.ForestParams(num_trees=2, max_depth=2)), models, "clicks")
    assert forest(MD.load(models, "clicks")) == before
    with pytest.raises(FileNotFoundError):
        MD.load(models, "never saved")


def test_training_rows_are_dealt_out_as_asked(requests):
    train = T.labelled_split(requests)[0]
    assert by_request(train, 5).rdd.getNumPartitions() == 5
    assert by_request(train).rdd.getNumPartitions() == 8  # the session's shuffle partitions
    fits = [forest(MD.fit(train, MD.forest_estimator(SMALL), partitions=3)).partition("\n")[2] for _ in range(2)]
    assert fits[0] == fits[1], "equal settings give equal models"


@pytest.mark.parametrize("sorted_keys,ranges", [(100_000, 4096), (3, 4)])
def test_limit_by_key_bound(spark, monkeypatch, sorted_keys, ranges):
    monkeypatch.setattr(sampling, "SORTED_KEYS", sorted_keys)
    monkeypatch.setattr(sampling, "KEY_RANGES", ranges)
    keys = [5, 5, 5, 5, 5, 5, -2 ** 63, 2 ** 63 - 1, 0, 7, 8, 9, 10, -3, None, None, 5]
    rows = spark.createDataFrame([(k, f"row {i}") for i, k in enumerate(keys)], "request_id bigint, note string")
    ordered = sorted(keys, key=lambda k: (k is None, k or 0))
    for n in (0, 1, 3, 5, 10, 14, 15, 16, 17, 40):
        got = sampling.limit_rows(rows.repartition(4), n).collect()
        assert [r.request_id for r in got] == ordered[:n], n
        assert len({r.note for r in got}) == len(got)


def test_limit_sends_no_task_rows_of_every_partition(spark):
    rows = spark.range(0, 400_000, numPartitions=8).withColumnRenamed("id", "request_id")
    bound = sampling.smallest_keys_bound(rows, 150_000)
    assert bound == (149_999, 149_999)
    plan = sampling.limit_rows(rows, 150_000)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrdered" not in plan


def test_segments_match_sql_and_ignore_repeated_requests(spark, odd_dir):
    assert_same(EV.holdout_quality_by_segment(spark, odd_dir), odd_dir, EV.HOLDOUT_QUALITY_BY_SEGMENT_SQL)
    scores = spark.createDataFrame([("a", 1, 1, 1.0), ("a", 2, 0, 1.0), ("a", 3, 1, 0.0), ("a", 1, None, 1.0),
                                    ("a", 9, 1, 1.0)], "run_id string, request_id int, label int, prediction double")
    coded = spark.createDataFrame([(1, 1), (2, 1), (2, 3), (3, None)], "request_id int, os int")
    want = {(1, 2, 1, 1, 0, 0), (3, 1, 0, 1, 0, 0)}
    for rows in (coded, coded.union(coded)):
        got = quality_by_segment(scores, rows, ["os"])
        assert {tuple(r) for r in got.select("code", "n", "tp", "fp", "fn", "tn").collect()} == want
