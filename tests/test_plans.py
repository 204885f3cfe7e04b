"""Physical-plan properties: scoring is one scan with no shuffle and no Python,
reports read only the columns they use, and no job evaluates Python per row."""

from __future__ import annotations

import contextlib
import io

import pytest

from bidscore.operators.dedup import dedup_requests
from bidscore.plans import evaluation as V
from bidscore.plans import reports as R


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_report_prunes_columns_at_the_scan(spark, odd_dir):
    plan = plan_text(R.click_rate_by_os_orientation(spark, odd_dir))
    assert "ReadSchema: struct<os:string,size:array<bigint>,label:boolean>" in plan
    assert "PartialAggregate" in plan or "partial_count" in plan


def test_dedup_limits_groups_before_the_shuffle(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/bid_requests.parquet")
    plan = plan_text(dedup_requests(df))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [R.publisher_click_report, R.interest_pair_cooccurrence, V.threshold_sweep,
                                 V.calibration_by_bin])
def test_no_python_evaluation(spark, odd_dir, job):
    plan = plan_text(job(spark, odd_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
