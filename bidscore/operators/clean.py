"""Model-column projection, class filters, imputation and the cleaning projection.

Cleaning is one projection over the input: every row is kept, category columns
become their codes, nulls in bid floor and time are filled with means, and the
interest text becomes tokens plus 26 flags. The means are computed in one
aggregate pass (or passed in, as a saved model does), so the cleaning itself
never shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscore import schema
from bidscore.functions import encoders as enc


def resolve_columns(df: DataFrame, wanted: Sequence[str], optional: Sequence[str] = ()) -> list[Column]:
    """Select ``wanted`` columns by case-insensitive name, output under the wanted names."""
    by_lower: dict[str, str] = {}
    for c in df.columns:
        by_lower.setdefault(c.lower(), c)
    cols = []
    for name in wanted:
        actual = by_lower.get(name.lower())
        if actual is None:
            if name in optional:
                continue
            raise ValueError(f"input has no column {name!r} (columns: {', '.join(df.columns)})")
        cols.append(F.col(enc.ident(actual)).alias(name))
    return cols


def select_model_columns(df: DataFrame, scoring: bool = False, key: str = "request_id") -> DataFrame:
    """Keep the key and the model's input columns; drop everything else.

    In scoring mode ``label`` is left out, and its absence is not an error.
    """
    wanted = [key] + [c for c in schema.MODEL_INPUT_COLUMNS if not (scoring and c == "label")]
    return df.select(*resolve_columns(df, wanted))


def filter_by_label(df: DataFrame, label: bool = False) -> DataFrame:
    """Rows whose label equals ``label``; null labels never match."""
    return df.where(F.col("label") == F.lit(label))


def column_means(df: DataFrame) -> DataFrame:
    """One row: means and non-null counts of bidfloor and timestamp, in one pass.

    The time sum is exact (decimal), so the mean does not depend on row order.
    """
    return df.agg(
        F.avg("bidfloor").alias("bidfloor_mean"),
        F.count("bidfloor").alias("bidfloor_count"),
        F.expr("CAST(try_divide(sum(CAST(`timestamp` AS DECIMAL(38,0))), count(`timestamp`)) AS DOUBLE)").alias(
            "timestamp_mean"
        ),
        F.count("timestamp").alias("timestamp_count"),
        F.expr("sum(CAST(`timestamp` AS DECIMAL(38,0))) div count(`timestamp`)").alias("timestamp_mean_trunc"),
    )


@dataclass(frozen=True)
class Means:
    """Imputation values: the bid floor mean and the time mean truncated to seconds."""

    bidfloor: float | None
    timestamp: int | None

    def require(self) -> Means:
        if self.bidfloor is None:
            raise ValueError("cannot impute bidfloor: every bidfloor value is null")
        if self.timestamp is None:
            raise ValueError("cannot impute timestamp: every timestamp value is null")
        return self


def fit_means(df: DataFrame) -> Means:
    """Compute the two imputation means with one aggregate; only two numbers reach the driver."""
    row = column_means(df).select("bidfloor_mean", "timestamp_mean_trunc").first()
    ts = row["timestamp_mean_trunc"]
    return Means(row["bidfloor_mean"], None if ts is None else int(ts))


def impute_bidfloor(df: DataFrame, mean: float | None = None) -> DataFrame:
    """request_id, bidfloor and bidfloor_filled (nulls replaced by the input's mean)."""
    if mean is None:
        mean = fit_means(df).bidfloor
        if mean is None:
            raise ValueError("cannot impute bidfloor: every bidfloor value is null")
    return df.select(
        "request_id", "bidfloor", F.coalesce(F.col("bidfloor"), F.lit(float(mean))).alias("bidfloor_filled")
    )


def impute_timestamp(df: DataFrame, mean: int | None = None) -> DataFrame:
    """request_id, timestamp and timestamp_filled (nulls replaced by the truncated mean)."""
    if mean is None:
        mean = fit_means(df).timestamp
        if mean is None:
            raise ValueError("cannot impute timestamp: every timestamp value is null")
    return df.select(
        "request_id",
        "timestamp",
        F.coalesce(F.col("timestamp"), F.lit(int(mean)).cast("bigint")).alias("timestamp_filled"),
    )


def code_columns_sql(
    exchanges: Sequence[str] = schema.KNOWN_EXCHANGES,
    media: Sequence[str] = schema.KNOWN_MEDIA,
    square_code: int = 0,
) -> dict[str, str]:
    """SQL for the six category codes, keyed by the raw column each replaces."""
    return {
        "appOrSite": enc.app_or_site_code_sql("appOrSite"),
        "os": enc.os_code_sql("os"),
        "size": enc.orientation_code_sql("size", square_code),
        "type": enc.type_code_sql("type"),
        "media": enc.media_code_sql("media", media),
        "exchange": enc.exchange_code_sql("exchange", exchanges),
    }


CLEAN_COLUMNS = [
    "request_id",
    "appOrSite",
    "bidfloor",
    "timestamp",
    "os",
    "size",
    "label",
    "type",
    "interests",
    "media",
    "exchange",
] + schema.INTEREST_FLAG_COLUMNS


def clean_requests(
    df: DataFrame,
    means: Means | None = None,
    exchanges: Sequence[str] = schema.KNOWN_EXCHANGES,
    media: Sequence[str] = schema.KNOWN_MEDIA,
    square_code: int = 0,
    with_label: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """The cleaned model table: one output row per input row, in one projection.

    ``means`` defaults to the means of ``df`` itself. ``carry`` names extra raw
    columns to keep (for example ``publisher``).
    """
    if means is None:
        means = fit_means(df)
    means.require()
    codes = code_columns_sql(exchanges, media, square_code)
    tokens = df.select(
        "request_id",
        F.expr(codes["appOrSite"]).alias("appOrSite"),
        F.coalesce(F.col("bidfloor"), F.lit(float(means.bidfloor))).alias("bidfloor"),
        F.coalesce(F.col("timestamp"), F.lit(int(means.timestamp)).cast("bigint")).alias("timestamp"),
        F.expr(codes["os"]).alias("os"),
        F.expr(codes["size"]).alias("size"),
        *([F.expr(enc.label_code_sql("label")).alias("label")] if with_label else []),
        F.expr(codes["type"]).alias("type"),
        F.expr(enc.interest_tokens_sql("interests")).alias("interests"),
        F.expr(codes["media"]).alias("media"),
        F.expr(codes["exchange"]).alias("exchange"),
        *[F.col(enc.ident(c)) for c in carry],
    )
    flags = [F.expr(enc.interest_flag_sql("interests", i)).alias(f"IAB{i}") for i in schema.INTEREST_CATEGORIES]
    return tokens.select("*", *flags)


def class_balance(df: DataFrame) -> DataFrame:
    """One row: n labelled rows, neg non-clicks and p = (n - neg) / n (null labels left out)."""
    return df.agg(
        F.count("label").alias("n"),
        F.count_if(~F.col("label")).alias("neg"),
    ).select("n", "neg", F.expr("try_divide(n - neg, n)").cast("double").alias("p"))


def click_share(df: DataFrame, label_col: str = "label") -> float:
    """The click share p of the labelled rows; fails when only one class is present.

    Accepts a boolean label or an integer 0/1 label.
    """
    row = df.agg(
        F.count(label_col).alias("n"),
        F.count_if(F.col(label_col).cast("int") == 0).alias("neg"),
    ).first()
    n, neg = row["n"], row["neg"]
    if n == 0 or neg in (0, n):
        raise ValueError(
            f"class weights need both classes: {n} labelled rows, {neg} non-clicks, {n - neg} clicks"
        )
    return (n - neg) / n


def with_class_weights(df: DataFrame, p: float, label_col: str = "label", weight_col: str = "classWeightCol") -> DataFrame:
    """Add weight p to non-clicks and 1 - p to clicks, so both classes weigh the same."""
    return df.withColumn(
        weight_col,
        F.when(F.col(label_col).cast("int") == 0, F.lit(float(p))).otherwise(F.lit(1.0 - float(p))),
    )


def class_weights(df: DataFrame) -> DataFrame:
    """request_id, label as 0/1 and classWeightCol for every labelled row."""
    labelled = df.where(F.col("label").isNotNull())
    p = click_share(labelled)
    return with_class_weights(
        labelled.select("request_id", F.col("label").cast("int").alias("label")), p
    )
