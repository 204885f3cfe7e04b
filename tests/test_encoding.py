"""Encoder jobs against their SQL statements, plus the documented edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bidscore.functions import encoders as enc
from bidscore.plans import encoding as E
from tests.compare import assert_same

CASES = [
    (E.encode_label, E.ENCODE_LABEL_SQL),
    (E.encode_os, E.ENCODE_OS_SQL),
    (E.encode_exchange, E.ENCODE_EXCHANGE_SQL),
    (E.encode_media, E.ENCODE_MEDIA_SQL),
    (E.encode_app_or_site, E.ENCODE_APP_OR_SITE_SQL),
    (E.encode_type, E.ENCODE_TYPE_SQL),
    (E.encode_orientation, E.ENCODE_ORIENTATION_SQL),
    (E.interest_tokens, E.INTEREST_TOKENS_SQL),
    (E.interest_flags, E.INTEREST_FLAGS_SQL),
    (E.array_to_text, E.ARRAY_TO_TEXT_SQL),
    (E.prediction_to_boolean, E.PREDICTION_TO_BOOLEAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_encoder_matches_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def _apply(spark, values, ddl, sql):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {ddl}")
    return [r[0] for r in df.orderBy("i").select(F.expr(sql)).collect()]


def test_os_edge_cases(spark):
    values = ["Android 9", "iOS", "WindowsPhone", "windows", "Windows", "ANDROID", "kiosk", "ios android", None]
    assert _apply(spark, values, "string", enc.os_code_sql("v")) == [1, 2, 3, 3, 0, 0, 2, 1, 0]


def test_exchange_and_media_edge_cases(spark):
    vocab = ["f8dd61fb7d4ebfa62cd6acceae3f5c69", "c7a327a5027c1c4de094b0a9f33afad6",
             "46135ae0b4946b5f2f74274e5618e697", "fe86ac12a6d9ccaa8a2be14a80ace2f8"]
    values = ["f8dd61fb7d4ebfa62cd6acceae3f5c69", "x-fe86ac12a6d9ccaa8a2be14a80ace2f8", "other", None]
    assert _apply(spark, values, "string", enc.exchange_code_sql("v", vocab)) == [1, 4, 0, 0]
    media = ["d476955e1ffb87c18490e87b235e48e7", "343bc308e60156fb39cd2af57337a958"]
    assert _apply(spark, ["343bc308e60156fb39cd2af57337a958", "other", None], "string",
                  enc.media_code_sql("v", media)) == [2, 0, 0]


def test_app_or_site_and_type(spark):
    assert _apply(spark, ["app", "site", "App", None], "string", enc.app_or_site_code_sql("v")) == [1, 2, 0, 0]
    assert _apply(spark, ["0", "3", "CLICK", "4", "click", None], "string", enc.type_code_sql("v")) == [0, 3, 4, 5, 5, 5]


def test_orientation(spark):
    values = [[300, 250], [320, 480], [200, 200], [300], [], [300, None], None, [320, 480, 1]]
    assert _apply(spark, values, "array<bigint>", enc.orientation_code_sql("v")) == [2, 3, 0, 0, 0, 0, 0, 3]
    assert _apply(spark, [[200, 200]], "array<bigint>", enc.orientation_code_sql("v", square_code=1)) == [1]


def test_tokens_and_flags(spark):
    values = ["IAB1,IAB17-12", "IAB1-2,IAB1-5", "IAB1, IAB2", "", None, "iab4"]
    assert _apply(spark, values, "string", enc.interest_tokens_sql("v")) == [
        ["1", "17"], ["1", "1"], ["1", " 2"], [""], ["UNKNOWN"], ["iab4"]]
    flags = ["IAB1,IAB17-12", "IAB1, IAB2", "3,1001", "IAB27", "iab4", "IAB01", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(flags)], "i int, v string")
    df = df.select("i", F.expr(enc.interest_tokens_sql("v")).alias("t"))
    got = [sorted(r[0]) for r in df.orderBy("i").select(F.expr(enc.interest_categories_sql("t"))).collect()]
    assert got == [[1, 17], [1], [3], [], [], [], []]


def test_array_text_and_prediction(spark):
    assert _apply(spark, [[300, 250], [300, None], [], None], "array<bigint>", enc.array_to_text_sql("v")) == [
        "[300,250]", "[300]", "[]", "[]"]
    assert _apply(spark, [0.0, 1.0, None], "double", enc.prediction_to_boolean_sql("v")) == [False, True, True]
