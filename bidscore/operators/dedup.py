"""Reduce repeated deliveries of a request to one row per request id.

The kept row is the first by event time (nulls last), then bid floor (nulls
last). Planned as a window over request_id; Spark places a per-partition group
limit before the shuffle, so copies are dropped map-side where possible.

Most requests of a stored log arrive once and need no comparison.
``split_by_repeats`` tells them from the rest by their ids alone, so only the
rest has to be shuffled with all its columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ORDER = ("timestamp", "bidfloor")
#: Rows of the table that marks repeated keys, and slots in each. It has a few MB at most, whatever the number of keys.
MARK_ROWS = 1 << 17
MARK_SLOTS = 64


def preference(order: Sequence[str | Column] = DEFAULT_ORDER) -> list[Column]:
    return [c if isinstance(c, Column) else F.col(c).asc_nulls_last() for c in order]


def first_per_key(df: DataFrame, key: str = "request_id", order: Sequence[str | Column] = DEFAULT_ORDER) -> DataFrame:
    """One row per key: the first under ``order`` ascending with nulls last."""
    w = Window.partitionBy(key).orderBy(*preference(order))
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def dedup_requests(df: DataFrame) -> DataFrame:
    """One row per request_id, columns unchanged."""
    return first_per_key(df, "request_id", DEFAULT_ORDER)


def split_by_repeats(df: DataFrame, key: str = "request_id") -> tuple[DataFrame, DataFrame]:
    """(single, others): rows whose key occurs once in ``df``, and all rows whose key may occur again.

    Every key has a slot, and rows in the slot of a repeated key count as
    ``others``. With very many repeated keys, few slots stay free and most rows are
    ``others``. ``df`` is read three times, once for its keys only.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(MARK_ROWS * MARK_SLOTS))
    row, bit = F.floor(slot / MARK_SLOTS), (slot % MARK_SLOTS).cast("int")
    repeated = df.groupBy(key).agg(F.count("*").alias("_rows")).where("_rows > 1")
    marks = F.broadcast(repeated.select(row.alias("_row"), bit.alias("_bit")).groupBy("_row").agg(
        F.expr("bit_or(shiftleft(1L, _bit))").alias("_marks")))
    marked = (row == F.col("_row")) & (F.getbit("_marks", bit) == 1)
    return df.join(marks, marked, "left_anti"), df.join(marks, marked, "left_semi")
