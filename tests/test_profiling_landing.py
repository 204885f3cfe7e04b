"""Profiles, data-quality counts, approximate summaries, CSV round trip and ingest."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest

from bidscore.plans import approximate as A
from bidscore.plans import profiling as PR
from bidscore.plans import sql_text as S
from tests.compare import assert_same, duck

CASES = [
    (PR.profile_request_values, PR.PROFILE_REQUEST_VALUES_SQL),
    (PR.data_quality_report, PR.DATA_QUALITY_REPORT_SQL),
    (PR.sql_on_cleaned, PR.SQL_ON_CLEANED_SQL),
    (A.approx_heavy_publishers, A.APPROX_HEAVY_PUBLISHERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_cleaned_view_schema(spark, odd_dir):
    described = {r["col_name"]: r["data_type"] for r in PR.register_cleaned_view(spark, odd_dir).collect()}
    assert described["interests"] == "array<string>" and described["IAB26"] == "int"
    assert spark.table("requests_clean").count() == spark.read.parquet(f"{odd_dir}/bid_requests.parquet").count()


def test_distinct_estimates_within_bound(spark, odd_dir):
    exact = {r[0]: r for r in duck(odd_dir).sql(A.APPROX_DISTINCT_IDS_EXACT_SQL).fetchall()}
    got = A.approx_distinct_ids(spark, odd_dir).collect()
    assert {r["exchange"] for r in got} == set(exact)
    for r in got:
        _, rows, pubs, media = exact[r["exchange"]]
        assert r["rows"] == rows
        assert abs(r["publishers_est"] - pubs) <= 0.05 * pubs
        assert abs(r["media_est"] - media) <= 0.05 * media


def test_quantiles_within_rank_error(spark, odd_dir):
    got = A.approx_bidfloor_quantiles(spark, odd_dir).collect()
    con = duck(odd_dir)
    for r in got:
        values = sorted(v for (v,) in con.sql(
            f"SELECT bidfloor FROM bid_requests WHERE bidfloor IS NOT NULL AND {S.app_or_site_code()} = {r['app_or_site']}"
        ).fetchall())
        n = len(values)
        assert r["floor_rows"] == n
        target = math.ceil(r["q"] * n)
        ok = [j for j in range(1, n + 1) if values[j - 1] == r["value"] and abs(j - target) <= 0.01 * n]
        assert ok, r


def test_csv_keeps_awkward_strings(spark, tmp_path):
    from bidscore.sources import csv_io
    # Made-up values that stress CSV quoting.
    rows = [(1, 'a,b', ' lead', 'say "hi"', 'tab\there', 'café', None, ''), (2, '\\', 'x\\"', '"', "'", 'ü', '', None)]
    ddl = "id bigint, a string, b string, c string, d string, e string, f string, g string"
    df = spark.createDataFrame(rows, ddl)
    path = str(tmp_path / "csv")
    csv_io.write_csv(df, path)
    back = sorted(tuple(r) for r in csv_io.read_csv(spark, path, ddl).collect())
    assert back == sorted(rows)
