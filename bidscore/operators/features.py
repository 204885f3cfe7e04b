"""Feature stages shared by every click model.

``feature_stages`` returns the pipeline prefix Imputer -> SQLTransformer ->
VectorAssembler. The imputer learns the bid floor and time means from the
rows the model is fitted on and stores them in the saved model; the SQL stage
applies the same encoder expressions as the standalone cleaning. New columns
carry an ``f_`` prefix, so the raw request columns survive scoring untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscore import schema
from bidscore.functions import encoders as enc
from bidscore.operators.clean import code_columns_sql

FEATURE_PREFIX = "f_"


def feature_column(slot: str) -> str:
    return FEATURE_PREFIX + slot


def feature_sql(
    exchanges: Sequence[str] = schema.KNOWN_EXCHANGES,
    media: Sequence[str] = schema.KNOWN_MEDIA,
    square_code: int = 0,
) -> str:
    """SQLTransformer statement adding every ``f_`` slot column to the input."""
    codes = code_columns_sql(exchanges, media, square_code)
    tokens = f"{FEATURE_PREFIX}interest_tokens"
    inner = (
        f"SELECT *, {enc.interest_tokens_sql('interests')} AS {tokens}, "
        + ", ".join(f"{sql} AS {feature_column(name)}" for name, sql in codes.items())
        + f", `{FEATURE_PREFIX}bidfloor_filled` AS {feature_column('bidfloor')} FROM __THIS__"
    )
    flags = ", ".join(
        f"{enc.interest_flag_sql(tokens, i)} AS {feature_column(f'IAB{i}')}" for i in schema.INTEREST_CATEGORIES
    )
    return f"SELECT *, {flags} FROM ({inner})"


def feature_stages(
    slots: Sequence[str] = schema.FEATURE_SLOTS,
    exchanges: Sequence[str] = schema.KNOWN_EXCHANGES,
    media: Sequence[str] = schema.KNOWN_MEDIA,
    square_code: int = 0,
) -> list:
    imputer = Imputer(
        inputCols=["bidfloor", "timestamp"],
        outputCols=[f"{FEATURE_PREFIX}bidfloor_filled", f"{FEATURE_PREFIX}timestamp_filled"],
        strategy="mean",
    )
    encode = SQLTransformer(statement=feature_sql(exchanges, media, square_code))
    assemble = VectorAssembler(
        inputCols=[feature_column(s) for s in slots], outputCol="features", handleInvalid="error"
    )
    return [imputer, encode, assemble]


def assemble_features(cleaned: DataFrame, slots: Sequence[str] = schema.FEATURE_SLOTS) -> DataFrame:
    """request_id and the slot values of a cleaned table as an array of doubles.

    A null slot fails the job: the assembler is set to raise, not to skip.
    """
    vec = VectorAssembler(inputCols=list(slots), outputCol="_features", handleInvalid="error").transform(
        cleaned.select("request_id", *[F.col(enc.ident(s)).cast("double").alias(s) for s in slots])
    )
    return vec.select("request_id", vector_to_array("_features").alias("features"))
