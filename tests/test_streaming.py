"""Streaming jobs and the keyed upsert table on small made-up arrivals:
restarts lose and repeat nothing, late rows are dropped by the watermark,
re-applied batches change nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bidscore import schema
from bidscore.operators.dedup import dedup_requests
from bidscore.streaming import jobs, upsert
from bidscore.streaming.common import run_until_drained

T0 = 1772409600  # 2026-03-02 00:00 UTC


def _requests(spark, rows):
    return spark.createDataFrame(rows, schema.REQUEST_SCHEMA)


def _row(rid, ts, label=False, exchange="x", bidfloor=1.0):
    return (rid, "app", bidfloor, ts, "iOS", [300, 250], "1", "IAB1", "m", exchange, "p", label)


def _land(df, folder):
    df.coalesce(1).write.mode("overwrite").parquet(folder)


def test_dedup_stream_survives_restart(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(_requests(spark, [_row(1, T0), _row(2, T0), _row(1, T0 + 5)]), f"{src}/a")
    run_until_drained(jobs.dedup_requests(spark, src, out, ckpt), 300)
    _land(_requests(spark, [_row(2, T0 + 9), _row(3, T0), _row(3, T0)]), f"{src}/b")
    run_until_drained(jobs.dedup_requests(spark, src, out, ckpt), 300)
    # A third run with nothing new must not emit anything again.
    run_until_drained(jobs.dedup_requests(spark, src, out, ckpt), 300)
    ids = sorted(r[0] for r in spark.read.parquet(out).select("request_id").collect())
    assert ids == [1, 2, 3]


def test_window_counts_match_batch_after_restart(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = [_row(1, T0 + 30, True, "930049df2af804ffe39de9f40979864a"), _row(2, T0 + 700), _row(3, None)]
    second = [_row(4, T0 + 40), _row(5, T0 - 3600, True), _row(6, 0)]  # a late row and a zero time
    _land(_requests(spark, first), f"{src}/a")
    run_until_drained(jobs.click_counts_by_window(spark, src, out, ckpt), 300)
    _land(_requests(spark, second), f"{src}/b")
    run_until_drained(jobs.click_counts_by_window(spark, src, out, ckpt), 300)
    got = {(r["window_start"], r["exchange"]): (r["requests"], r["clicks"])
           for r in jobs.read_window_counts(spark, out).collect()}
    start = dt.datetime(2026, 3, 2)
    assert got == {
        (start, 1): (1, 1),
        (start, 0): (1, 0),
        (start + dt.timedelta(minutes=10), 0): (1, 0),
        (start - dt.timedelta(hours=1), 0): (1, 1),
        (dt.datetime(1970, 1, 1), 0): (1, 0),
    }


def test_late_rows_are_dropped_by_watermark(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(_requests(spark, [_row(1, T0), _row(2, T0 + 3 * 3600)]), f"{src}/a")
    run_until_drained(jobs.late_aware_click_counts(spark, src, out, ckpt, lateness="1 hour"), 300)
    # Far behind the watermark: discarded.
    _land(_requests(spark, [_row(3, T0 + 60, True), _row(4, T0 + 6 * 3600)]), f"{src}/b")
    run_until_drained(jobs.late_aware_click_counts(spark, src, out, ckpt, lateness="1 hour"), 300)
    got = {r["window_start"]: (r["requests"], r["clicks"]) for r in spark.read.parquet(out).collect()}
    assert got[dt.datetime(2026, 3, 2)] == (1, 0)
    assert all(v[0] >= 1 for v in got.values())


def test_ingest_stream_quarantines_and_resumes(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # Made-up landed lines, some broken on purpose.
    lines = [(1, "f", 1, '{"request_id": 10, "bidfloor": 1.5}'), (2, "f", 2, '{"request_id": 11, "bidfloor": "x"}'),
             (3, "f", 3, "not json"), (4, "g", 1, '{"request_id": 12, "label": true}')]
    ddl = "line_id bigint, file_name string, line_no bigint, line string"
    _land(spark.createDataFrame(lines[:2], ddl), f"{src}/a")
    run_until_drained(jobs.ingest_lines(spark, src, out, ckpt), 300)
    _land(spark.createDataFrame(lines[2:], ddl), f"{src}/b")
    run_until_drained(jobs.ingest_lines(spark, src, out, ckpt), 300)
    valid = sorted(r["line_id"] for r in jobs.read_ingested(spark, out).collect())
    bad = {r["line_id"]: r["reason"] for r in jobs.read_ingested(spark, out, "quarantined").collect()}
    assert valid == [1, 4]
    assert bad == {2: "bidfloor is not a number", 3: "not valid JSON"}


def test_upsert_is_idempotent_and_matches_dedup(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = [_row(1, T0 + 5, bidfloor=2.0), _row(1, T0, bidfloor=3.0), _row(2, None), _row(2, T0),
            _row(3, T0, bidfloor=None), _row(3, T0, bidfloor=1.0), _row(4, T0)]
    batches = [rows[:3], rows[3:5], rows[5:]]
    for b in [batches[2], batches[0], batches[1], batches[0]]:
        upsert.merge_batch(spark, _requests(spark, b), table)
    got = sorted((r["request_id"], r["timestamp"], r["bidfloor"]) for r in upsert.read_table(spark, table).collect())
    want = sorted((r["request_id"], r["timestamp"], r["bidfloor"])
                  for r in dedup_requests(_requests(spark, rows)).collect())
    assert got == want == [(1, T0, 3.0), (2, T0, 1.0), (3, T0, 1.0), (4, T0, 1.0)]
    upsert.compact(spark, table, str(tmp_path / "compacted"))
    assert spark.read.parquet(str(tmp_path / "compacted")).count() == 4


def test_failed_merge_leaves_the_table_as_it_was(spark, tmp_path):
    table = str(tmp_path / "table")
    upsert.merge_batch(spark, _requests(spark, [_row(1, T0), _row(2, T0)]), table)
    second = _requests(spark, [_row(2, T0 - 5), _row(3, T0)])
    # Made up for the test: one row of the batch makes its task fail while writing.
    broken = second.withColumn("publisher", F.when(F.col("request_id") == 3, F.raise_error(F.lit("lost"))).otherwise("p"))
    with pytest.raises(Exception, match="lost"):
        upsert.merge_batch(spark, broken, table)
    assert {(r["request_id"], r["timestamp"]) for r in upsert.read_table(spark, table).collect()} == {(1, T0), (2, T0)}
    upsert.merge_batch(spark, second, table)
    assert {(r["request_id"], r["timestamp"]) for r in upsert.read_table(spark, table).collect()} == {
        (1, T0), (2, T0 - 5), (3, T0)}
