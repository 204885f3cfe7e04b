"""Per-column encoder jobs: each shows a raw request column next to its code.

Every job is a single projection over one table scan (no shuffle); the scan
reads only the columns the projection needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscore import schema
from bidscore.functions import encoders as enc
from bidscore.plans import sql_text as S
from bidscore.sources.tables import read_table


def _code(spark: SparkSession, tables_dir: str, raw: str, code_sql: str, out: str, table: str = "bid_requests") -> DataFrame:
    df = read_table(spark, tables_dir, table)
    return df.select("request_id", enc.ident(raw), F.expr(code_sql).alias(out))


def encode_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boolean click label as an integer class (null stays null)."""
    return _code(spark, tables_dir, "label", enc.label_code_sql("label"), "label_code")


ENCODE_LABEL_SQL = f"SELECT request_id, label, {S.label_code()} AS label_code FROM bid_requests"


def encode_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-text operating system as 1 Android, 2 iOS, 3 Windows phone, 0 other."""
    return _code(spark, tables_dir, "os", enc.os_code_sql("os"), "os_code")


ENCODE_OS_SQL = f"SELECT request_id, os, {S.os_code()} AS os_code FROM bid_requests"


def encode_exchange(spark: SparkSession, tables_dir: str, vocabulary=schema.KNOWN_EXCHANGES) -> DataFrame:
    """Exchange id as the position of the first known id it contains, else 0."""
    return _code(spark, tables_dir, "exchange", enc.exchange_code_sql("exchange", vocabulary), "exchange_code")


ENCODE_EXCHANGE_SQL = f"SELECT request_id, exchange, {S.exchange_code()} AS exchange_code FROM bid_requests"


def encode_media(spark: SparkSession, tables_dir: str, vocabulary=schema.KNOWN_MEDIA) -> DataFrame:
    """Medium id as the position of the first known id it contains, else 0."""
    return _code(spark, tables_dir, "media", enc.media_code_sql("media", vocabulary), "media_code")


ENCODE_MEDIA_SQL = f"SELECT request_id, media, {S.media_code()} AS media_code FROM bid_requests"


def encode_app_or_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placement kind as 1 app, 2 site, 0 otherwise (exact match)."""
    return _code(spark, tables_dir, "appOrSite", enc.app_or_site_code_sql("appOrSite"), "app_or_site_code")


ENCODE_APP_OR_SITE_SQL = (
    f'SELECT request_id, "appOrSite", {S.app_or_site_code()} AS app_or_site_code FROM bid_requests'
)


def encode_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request type as 0-3, 4 for CLICK, 5 for anything else."""
    return _code(spark, tables_dir, "type", enc.type_code_sql("type"), "type_code")


ENCODE_TYPE_SQL = f"SELECT request_id, type, {S.type_code()} AS type_code FROM bid_requests"


def encode_orientation(spark: SparkSession, tables_dir: str, square_code: int = 0) -> DataFrame:
    """Slot size as 2 wider than tall, 3 taller than wide, 0 otherwise."""
    return _code(spark, tables_dir, "size", enc.orientation_code_sql("size", square_code), "size_code")


ENCODE_ORIENTATION_SQL = f"SELECT request_id, size, {S.orientation_code()} AS size_code FROM bid_requests"


def interest_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interest text reduced to top-level category tokens."""
    return _code(spark, tables_dir, "interests", enc.interest_tokens_sql("interests"), "tokens")


INTEREST_TOKENS_SQL = f"SELECT request_id, interests, {S.interest_tokens()} AS tokens FROM bid_requests"


def interest_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IAB1..IAB26: whether each top-level category is listed."""
    df = read_table(spark, tables_dir, "bid_requests")
    tokens = df.select("request_id", F.expr(enc.interest_tokens_sql("interests")).alias("tokens"))
    return tokens.select(
        "request_id",
        *[F.expr(enc.interest_flag_sql("tokens", i)).alias(f"IAB{i}") for i in schema.INTEREST_CATEGORIES],
    )


INTEREST_FLAGS_SQL = (
    "SELECT request_id, "
    + ", ".join(f'{S.interest_flag("tokens", i)} AS "IAB{i}"' for i in schema.INTEREST_CATEGORIES)
    + f" FROM (SELECT request_id, {S.interest_tokens()} AS tokens FROM bid_requests)"
)


def array_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot size rendered as bracketed text for CSV output."""
    df = read_table(spark, tables_dir, "unlabeled_requests")
    return df.select("request_id", F.expr(enc.array_to_text_sql("size")).alias("size_text"))


ARRAY_TO_TEXT_SQL = f"SELECT request_id, {S.array_to_text()} AS size_text FROM unlabeled_requests"


def prediction_to_boolean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class number as the boolean click label of scored output."""
    df = read_table(spark, tables_dir, "holdout_scores")
    return df.select("run_id", "request_id", F.expr(enc.prediction_to_boolean_sql("prediction")).alias("predicted_click"))


PREDICTION_TO_BOOLEAN_SQL = (
    f"SELECT run_id, request_id, {S.prediction_to_boolean()} AS predicted_click FROM holdout_scores"
)
