"""Property tests: encoders against a plain-Python statement of their rules on
random text, and laws of the split and the cleaning."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bidscore import schema
from bidscore.functions import encoders as enc
from bidscore.operators import clean as C
from bidscore.operators.sampling import holdout_side

PIECES = ["android", "Android", "ios", "iOS", "windows", "Windows", "Phone", " ", "OS", "IAB", "IAB1", "-", "-12",
          ",", "17", "2", "x", "é", "app", "site", "CLICK", "0", "3"]
texts = st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=6).map("".join), st.text(max_size=8))


def os_rule(v):
    if v is None:
        return 0
    for code, needles in schema.OS_PATTERNS:
        if any(n in v for n in needles):
            return code
    return 0


def tokens_rule(v):
    if v is None:
        return ["UNKNOWN"]
    return re.sub("IAB|-[0-9]*", "", v).split(",")


def type_rule(v):
    return dict(schema.TYPE_CODES).get(v, schema.TYPE_UNKNOWN_CODE) if v is not None else schema.TYPE_UNKNOWN_CODE


@settings(max_examples=8, deadline=None)
@given(st.lists(texts, min_size=1, max_size=60))
def test_text_encoders_follow_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.orderBy("i").select(
        F.expr(enc.os_code_sql("v")).alias("os"),
        F.expr(enc.interest_tokens_sql("v")).alias("tokens"),
        F.expr(enc.type_code_sql("v")).alias("type"),
        F.expr(enc.app_or_site_code_sql("v")).alias("app"),
    ).collect()
    for v, r in zip(values, rows):
        assert r["os"] == os_rule(v)
        assert list(r["tokens"]) == tokens_rule(v)
        assert r["type"] == type_rule(v)
        assert r["app"] == {"app": 1, "site": 2}.get(v, 0)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(st.one_of(st.none(), st.integers(0, 2000)), max_size=4)),
                min_size=1, max_size=60))
def test_orientation_follows_rule(spark, sizes):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(sizes)], "i int, v array<bigint>")
    got = [r[0] for r in df.orderBy("i").select(F.expr(enc.orientation_code_sql("v"))).collect()]
    for v, g in zip(sizes, got):
        w = v[0] if v and len(v) > 0 else None
        h = v[1] if v and len(v) > 1 else None
        want = 0 if w is None or h is None else (2 if w > h else 3 if w < h else 0)
        assert g == want


def test_split_ignores_partitioning_and_matches_md5(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/bid_requests.parquet").select("request_id")
    a = {(r[0], r[1]) for r in df.select("request_id", holdout_side().alias("s")).collect()}
    b = {(r[0], r[1]) for r in df.repartition(7).select("request_id", holdout_side().alias("s")).collect()}
    assert a == b
    for rid, side in list(a)[:200]:
        h = int(hashlib.md5(f"42:{rid}".encode()).hexdigest()[:8], 16)
        assert side == ("test" if h % 100 >= 80 else "train")


def test_cleaning_keeps_every_row_and_fills_every_slot(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/bid_requests.parquet")
    cleaned = C.clean_requests(df)
    assert cleaned.count() == df.count()
    nulls = cleaned.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in schema.FEATURE_SLOTS]).first()
    assert all(v == 0 for v in nulls)
