"""Repeatable bounded slices, the hash hold-out split and stable row ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscore import schema, storage


def split_hash(key: str = "request_id", seed: int = schema.SPLIT_SEED) -> Column:
    """First 8 hex digits of md5("<seed>:<key>") read as a base-16 integer."""
    text = F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def holdout_side(key: str = "request_id", seed: int = schema.SPLIT_SEED, test_percent: int = schema.TEST_PERCENT) -> Column:
    """'test' or 'train' from the key alone, so rows with one key share a side and
    the split never depends on partitioning or row order."""
    return F.when(split_hash(key, seed) % 100 >= 100 - test_percent, F.lit("test")).otherwise(F.lit("train"))


def holdout_split(df: DataFrame, key: str = "request_id", seed: int = schema.SPLIT_SEED,
                  test_percent: int = schema.TEST_PERCENT) -> tuple[DataFrame, DataFrame]:
    """(train, test): two filters over the same input; no shuffle."""
    side = holdout_side(key, seed, test_percent)
    return df.where(side == "train"), df.where(side == "test")


SORTED_KEYS = 100_000
KEY_RANGES = 4096


def smallest_keys_bound(keys: DataFrame, n: int) -> tuple[int, int] | None:
    """The n-th smallest value in the integer column of ``keys``, and how many values lie below it.

    None where there are fewer than n values (nulls do not count). Keys are
    counted in equal ranges, and the range that holds the n-th is cut again
    until it has at most ``SORTED_KEYS`` values or a single distinct one. No task
    receives more than that, whatever n and the number of partitions are.
    """
    key = F.col(keys.columns[0])
    low, high, rows = keys.agg(F.min(key), F.max(key), F.count(key)).first()
    below = 0
    if n < 1 or rows < n:
        return None
    while low < high and rows > SORTED_KEYS:
        width = -(-(high - low + 1) // KEY_RANGES)
        # In decimals, since the span of 64-bit keys can exceed 64 bits.
        place = F.floor((key.cast("decimal(20,0)") - F.lit(low)) / F.lit(width).cast("decimal(20,0)")).cast("int")
        inside = keys.where(key.between(low, high)).select(place.alias("range"), key.alias("key"))
        for row in sorted(inside.groupBy("range").agg(F.min("key"), F.max("key"), F.count("*")).collect()):
            if below + row[3] >= n:
                _, low, high, rows = row
                break
            below += row[3]
    if low < high:
        inside = keys.where(key.between(low, high)).select(key.alias("key"))
        low = inside.orderBy("key").offset(n - below - 1).first()["key"]
        below += inside.where(F.col("key") < low).count()
    return low, below


def limit_rows(df: DataFrame, n: int = 1000, key: str = "request_id") -> DataFrame:
    """The n rows with the smallest integer keys, in their order; rows without a key come last.

    The n-th smallest key is found first, reading the key column only. The rows
    up to it are then a plain filter, which every task applies to its own rows.
    """
    k = F.col(key)
    found = smallest_keys_bound(df.select(key), n)
    if found:
        bound, below = found
        chosen, last, missing = df.where(k < bound), df.where(k == bound), n - below
    else:
        chosen, last = df.where(k.isNotNull()), df.where(k.isNull())
        missing = max(0, n - chosen.count()) if n > 0 else 0
        chosen = chosen if n > 0 else df.limit(0)
    return chosen.unionByName(last.limit(missing)).orderBy(k.asc_nulls_last())


def assign_row_id(df: DataFrame, column: str = "row_id") -> DataFrame:
    """Add a unique 64-bit id to a keyless table and write it once.

    ``monotonically_increasing_id`` depends on partitioning, so the ids are
    fixed in a stage table; every later read of the result sees the same ids.
    """
    return storage.materialize(df.select(F.monotonically_increasing_id().alias(column), "*"), "row_ids")
