"""Hold-out evaluation jobs against SQL, brute force and the logged matrices."""

from __future__ import annotations

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from bidscore.operators import metrics as M
from bidscore.operators.cumulative import running_totals
from bidscore.plans import evaluation as V
from tests.compare import assert_same, duck

CASES = [
    (V.evaluate_holdout_runs, V.EVALUATE_HOLDOUT_RUNS_SQL),
    (V.confusion_matrix, V.CONFUSION_MATRIX_SQL),
    (V.accuracy, V.ACCURACY_SQL),
    (V.precision_by_class, V.PRECISION_BY_CLASS_SQL),
    (V.recall_by_class, V.RECALL_BY_CLASS_SQL),
    (V.f1_by_class, V.F1_BY_CLASS_SQL),
    (V.roc_auc_hard, V.ROC_AUC_HARD_SQL),
    (V.roc_auc_by_score, V.ROC_AUC_BY_SCORE_SQL),
    (V.threshold_sweep, V.THRESHOLD_SWEEP_SQL),
    (V.score_curve_points, V.SCORE_CURVE_POINTS_SQL),
    (V.calibration_by_bin, V.CALIBRATION_BY_BIN_SQL),
    (V.log_loss_by_run, V.LOG_LOSS_BY_RUN_SQL),
    (V.lift_by_decile, V.LIFT_BY_DECILE_SQL),
    (V.run_leaderboard, V.RUN_LEADERBOARD_SQL),
    (V.append_experiment_log, V.APPEND_EXPERIMENT_LOG_SQL),
    (V.compare_repeated_runs, V.COMPARE_REPEATED_RUNS_SQL),
    (V.compare_runs_on_shared_requests, V.COMPARE_RUNS_ON_SHARED_REQUESTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


# Logged confusion matrices (tp, fp, fn, tn) and their metrics.
LOGGED = [
    (218, 0, 290, 19382, 0.985420, 1.0, 0.429134, 0.714567),
    (391, 6021, 119, 13359, 0.691302, 0.060979, 0.766667, 0.727993),
    (0, 0, 508, 19382, 0.974460, None, 0.0, 0.5),
    (551, 19339, 0, 0, 0.027702, 0.027702, 1.0, None),
    (3322, 57875, 1934, 136289, 0.700085, 0.054284, 0.632040, None),
    (0, 0, 1, 2, 0.666667, None, 0.0, None),
]


@pytest.mark.parametrize("tp,fp,fn,tn,acc,prec,rec,auc_hard", LOGGED)
def test_logged_matrices(spark, tp, fp, fn, tn, acc, prec, rec, auc_hard):
    counts = spark.createDataFrame([("r", tp + fp + fn + tn, tp, fp, fn, tn)],
                                   "run_id string, n bigint, tp bigint, fp bigint, fn bigint, tn bigint")
    row = M.with_count_metrics(counts).first()
    assert row["accuracy"] == pytest.approx(acc, abs=5e-7)
    assert (row["precision"] is None) == (prec is None)
    if prec is not None:
        assert row["precision"] == pytest.approx(prec, abs=5e-7)
    assert row["recall"] == pytest.approx(rec, abs=5e-7)
    if auc_hard is not None:
        assert row["auc_hard"] == pytest.approx(auc_hard, abs=5e-7)


def _brute_auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    if not pos or not neg:
        return None
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return s / (len(pos) * len(neg))


def test_auc_matches_brute_force_with_ties(spark):
    rng = random.Random(7)
    data = []
    for run, n in [("many-ties", 400), ("few-ties", 300), ("one-class", 20)]:
        for i in range(n):
            p = round(rng.random() * 4) / 4 if run == "many-ties" else rng.random()
            y = 0 if run == "one-class" else int(rng.random() < 0.2 + 0.5 * p)
            data.append((run, i, y, float(y), p))
    df = spark.createDataFrame(data, "run_id string, request_id bigint, label int, prediction double, probability double")
    got = {r["run_id"]: r["auc"] for r in M.roc_auc(df, partitions=8).collect()}
    for run in ["many-ties", "few-ties", "one-class"]:
        want = _brute_auc([(y, p) for r, _, y, _, p in data if r == run])
        if want is None:
            assert got[run] is None
        else:
            assert got[run] == pytest.approx(want, abs=1e-12)
    est = {r["run_id"]: r["auc_est"] for r in M.approx_auc(df).collect()}
    assert est["many-ties"] == pytest.approx(got["many-ties"], abs=0.01)
    assert est["few-ties"] == pytest.approx(got["few-ties"], abs=0.01)


def test_approx_auc_tells_close_scores_apart(spark):
    rows = [("tiny", int(i >= 1900), 1e-6 + i * 1e-12) for i in range(2000)]
    rows += [("tied", int(i % 3 == 0), 1e-6 if i % 2 else 1e-6 + (i % 3 == 0) * 1e-9) for i in range(2000)]
    df = spark.createDataFrame(rows, "run_id string, label int, probability double")
    est = {r["run_id"]: r["auc_est"] for r in M.approx_auc(df).collect()}
    for run in ["tiny", "tied"]:
        assert est[run] == pytest.approx(_brute_auc([(y, p) for r, y, p in rows if r == run]), abs=0.01)


def test_running_totals_independent_of_partitions(spark):
    rng = random.Random(3)
    rows = [(g, float(v), rng.randint(0, 5)) for g in "ab" for v in rng.sample(range(1000), 300)]
    df = spark.createDataFrame(rows, "g string, v double, x bigint")
    want = {}
    for g in "ab":
        acc = 0
        for _, v, x in sorted(r for r in rows if r[0] == g):
            acc += x
            want[(g, v)] = acc
    for b in (1, 4, 64):
        got = {(r["g"], r["v"]): r["cum_x"] for r in running_totals(df, "g", "v", ["x"], partitions=b).collect()}
        assert got == want


def test_approx_auc_close_to_exact(spark, odd_dir):
    exact = {r["run_id"]: r["auc"] for r in V.roc_auc_by_score(spark, odd_dir).collect()}
    est = {r["run_id"]: r["auc_est"] for r in V.approx_roc_auc(spark, odd_dir).collect()}
    assert exact.keys() == est.keys()
    for k, v in exact.items():
        if v is None:
            assert est[k] is None
        else:
            assert est[k] == pytest.approx(v, abs=0.01)


def test_experiment_log_rerun_keeps_one_row_per_run(spark, odd_dir, tmp_path):
    path = str(tmp_path / "log")
    first = V.append_experiment_log(spark, odd_dir, path).count()
    second = V.append_experiment_log(spark, odd_dir, path)
    assert second.count() == first == second.select("run_id").distinct().count()


def test_compare_repeated_runs(spark, odd_dir):
    got = V.compare_repeated_runs(spark, odd_dir).collect()
    assert got, "the registry holds repeated settings"
    for r in got:
        assert r["runs"] == len(r["run_ids"]) >= 2
        assert list(r["run_ids"]) == sorted(r["run_ids"])
        if r["min_auc_hard"] is not None:
            assert r["min_auc_hard"] <= r["max_auc_hard"]
    con = duck(odd_dir)
    groups = con.sql("""SELECT count(*) FROM (SELECT model, forest, logistic, features FROM model_runs
                        GROUP BY ALL HAVING count(*) >= 2)""").fetchall()[0][0]
    assert groups == len(got)


def test_running_totals_never_gather_a_group(spark):
    """Without broadcasts, no shuffle of the plan is on the group alone but that of the small table of range totals."""
    df = spark.createDataFrame([("a", float(v), 1) for v in range(100)], "g string, v double, x bigint")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        totals = running_totals(df, "g", "v", ["x"], partitions=4)
        plan = totals._jdf.queryExecution().executedPlan().toString()
        assert {(r["cum_x"], r["total_x"]) for r in totals.collect()} == {(n, 100) for n in range(1, 101)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(g#" in plan
    assert not re.search(r"hashpartitioning\(g#\d+, \d+\)", plan)


def test_parameter_text_is_plain_decimal(spark):
    from bidscore.operators.experiment_log import decimal_text
    values = [0.0, 0.01, 0.55, 0.5, 1.0, 0.001, 0.0001, 1e-7, 120.0, 12345678.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = [r[0] for r in df.orderBy("i").select(decimal_text(F.col("v"))).collect()]
    assert got == ["0.0", "0.01", "0.55", "0.5", "1.0", "0.001", "0.0001", "0.0000001", "120.0", "12345678.0"]
