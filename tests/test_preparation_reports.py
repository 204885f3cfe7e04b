"""Preparation jobs and reports against their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bidscore.plans import preparation as P
from bidscore.plans import reports as R
from tests.compare import assert_same, duck

CASES = [
    (P.select_model_columns, P.SELECT_MODEL_COLUMNS_SQL),
    (P.filter_by_label, P.FILTER_BY_LABEL_SQL),
    (P.column_means, P.COLUMN_MEANS_SQL),
    (P.impute_bidfloor, P.IMPUTE_BIDFLOOR_SQL),
    (P.impute_timestamp, P.IMPUTE_TIMESTAMP_SQL),
    (P.class_balance, P.CLASS_BALANCE_SQL),
    (P.class_weights, P.CLASS_WEIGHTS_SQL),
    (P.clean_request_log, P.CLEAN_REQUEST_LOG_SQL),
    (P.holdout_split, P.HOLDOUT_SPLIT_SQL),
    (P.attach_predictions, P.ATTACH_PREDICTIONS_SQL),
    (P.shape_output, P.SHAPE_OUTPUT_SQL),
    (R.click_rate_by_os_orientation, R.CLICK_RATE_BY_OS_ORIENTATION_SQL),
    (R.click_rate_by_exchange_media, R.CLICK_RATE_BY_EXCHANGE_MEDIA_SQL),
    (R.publisher_click_report, R.PUBLISHER_CLICK_REPORT_SQL),
    (R.top_publishers_by_clicks, R.TOP_PUBLISHERS_BY_CLICKS_SQL),
    (R.interest_click_rate, R.INTEREST_CLICK_RATE_SQL),
    (R.hourly_click_rate, R.HOURLY_CLICK_RATE_SQL),
    (R.bidfloor_by_outcome, R.BIDFLOOR_BY_OUTCOME_SQL),
    (R.type_label_crosstab, R.TYPE_LABEL_CROSSTAB_SQL),
    (R.feature_drift_train_vs_score, R.FEATURE_DRIFT_TRAIN_VS_SCORE_SQL),
    (R.interest_pair_cooccurrence, R.INTEREST_PAIR_COOCCURRENCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_limit_rows_takes_smallest_ids(spark, odd_dir):
    got = sorted(r[0] for r in P.limit_rows(spark, odd_dir).select("request_id").collect())
    want = sorted(r[0] for r in duck(odd_dir).sql(
        "SELECT request_id FROM bid_requests ORDER BY request_id LIMIT 1000").fetchall())
    assert got == want


def test_dedup_keeps_first_by_time_then_floor(spark, odd_dir):
    got = P.dedup_requests(spark, odd_dir)
    assert got.count() == got.select("request_id").distinct().count()
    assert_same(got.select("request_id", "timestamp", "bidfloor"), odd_dir,
                f'SELECT request_id, "timestamp", bidfloor FROM ({P.DEDUP_REQUESTS_SQL})')


def test_assign_row_id_unique_and_stable(spark, odd_dir):
    df = P.assign_row_id(spark, odd_dir)
    first = sorted(r[0] for r in df.select("row_id").collect())
    assert len(first) == len(set(first)) == spark.read.parquet(f"{odd_dir}/unlabeled_requests.parquet").count()
    again = sorted(r[0] for r in df.select("row_id").collect())
    assert first == again


def test_class_weights_balance(spark, odd_dir):
    w = P.class_weights(spark, odd_dir).groupBy("label").agg(F.sum("classWeightCol").alias("t")).collect()
    totals = {r["label"]: r["t"] for r in w}
    assert totals[0] == pytest.approx(totals[1])


def test_class_weights_one_class_fails(spark):
    from bidscore.operators.clean import class_weights
    df = spark.createDataFrame([(1, False), (2, False)], "request_id bigint, label boolean")
    with pytest.raises(ValueError, match="both classes"):
        class_weights(df).collect()


def test_impute_all_null_fails(spark):
    from bidscore.operators.clean import impute_bidfloor
    df = spark.createDataFrame([(1, None, 5)], "request_id bigint, bidfloor double, timestamp bigint")
    with pytest.raises(ValueError, match="every bidfloor"):
        impute_bidfloor(df)


def test_click_rate_by_day_and_exchange(spark, odd_dir):
    assert_same(R.click_rate_by_day_and_exchange(spark, odd_dir), odd_dir, R.CLICK_RATE_BY_DAY_AND_EXCHANGE_SQL)


def test_dedup_reports_removed_rows(spark, odd_dir, tmp_path):
    out = str(tmp_path / "dedup")
    kept = P.dedup_requests(spark, odd_dir, out).count()
    report = spark.read.parquet(f"{out}/report").first()
    total = spark.read.parquet(f"{odd_dir}/bid_requests.parquet").count()
    assert report["kept_rows"] == kept and report["input_rows"] == total
    assert report["removed_rows"] == total - kept > 0


def test_only_requests_that_may_repeat_are_compared(spark):
    from bidscore.operators.dedup import dedup_requests, split_by_repeats
    ddl = "request_id bigint, timestamp bigint, bidfloor double, os string"
    once = [(i, None if i % 3 else i, float(i), None) for i in range(500)]
    again = [(1000, 5, None, "a"), (1000, 5, 1.0, "b"), (1000, None, 0.1, "c"), (None, 7, 1.0, "d"), (None, 6, 1.0, "e")]
    rows = spark.createDataFrame(once + again + [(2000, 1, 1.0, "f")] * 300, ddl)
    single, others = split_by_repeats(rows)
    assert single.columns == others.columns == rows.columns
    assert others.count() <= 310
    got = single.unionByName(dedup_requests(others))
    assert sorted(got.collect(), key=str) == sorted(dedup_requests(rows).collect(), key=str)
    assert [split.count() for split in split_by_repeats(rows.limit(0))] == [0, 0]


def test_requests_with_their_own_id_are_not_shuffled(spark, odd_dir):
    from bidscore.operators.dedup import split_by_repeats
    single, _ = split_by_repeats(spark.read.parquet(f"{odd_dir}/bid_requests.parquet"))
    plan = single._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "Window" not in plan and "SortMergeJoin" not in plan
