"""Jobs on landed files: the daily table, loading and cleaning, deliveries by input file, timing and field lists.

Request lines written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from bidscore.operators import models as MD
from bidscore.operators.clean import CLEAN_COLUMNS
from bidscore.plans import profiling as PR
from bidscore.plans import training as T
from tests import json_rules
from tests.compare import assert_same

LINES_DDL = "line_id bigint, file_name string, line_no bigint, line string"
MONDAY, DAY = 1772409600, 86400  # 2026-03-02 00:00 UTC


def landed(spark, *texts, start=1, file="landing/train/a.json"):
    return spark.createDataFrame([(start + i, file, i, t) for i, t in enumerate(texts)], LINES_DDL)


def request(request_id, **fields):
    return json.dumps({"request_id": request_id} | fields)


def expected_daily(rows):
    """The table that the lines' rules give, one dict per request id."""
    best = {}
    for r in rows:
        p = json_rules.parse(r["line"])
        if p is None:
            continue
        t, floor = p["timestamp"], p["bidfloor"]
        rank = (p["label"] is None, t is None, t or 0, floor is None, floor or 0.0, r["line_id"])
        if p["request_id"] not in best or rank < best[p["request_id"]][0]:
            day = None if t is None else dt.date(1970, 1, 1) + dt.timedelta(days=t // DAY)
            best[p["request_id"]] = rank, (day, r["line_id"], p["os"], floor)
    return {key: row for key, (_, row) in best.items()}


@pytest.fixture(scope="module")
def tiny_models(spark, tiny_dir, tmp_path_factory):
    """A folder with the small forest "tiny"."""
    train, _ = T.labelled_split(spark.read.parquet(f"{tiny_dir}/bid_requests.parquet"))
    root = str(tmp_path_factory.mktemp("models"))
    MD.save(T.fit_forest(train, MD.ForestParams(num_trees=3, max_depth=3)), root, "tiny")
    return root


def test_view_schema_is_kept(spark, odd_dir):
    PR.sql_on_cleaned(spark, odd_dir)
    kept = spark.read.parquet(PR.view_schema_dir(spark, odd_dir))
    assert {r.col_name for r in kept.collect()} == set(CLEAN_COLUMNS)


def test_field_inventory_matches_sql(spark, odd_dir):
    assert_same(PR.json_field_inventory(spark, odd_dir), odd_dir, PR.JSON_FIELD_INVENTORY_SQL)
