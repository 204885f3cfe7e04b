"""Isotonic regression per group: the best fit to 0/1 outcomes that never falls as the score rises.

Neighbouring scores whose click shares are out of order are pooled until none
are. Pooling the pools of consecutive ranges gives the same result as pooling
all scores at once, so each task first pools one range of the sorted scores.
What is left for a group then meets in one task. These pools have distinct,
rising shares of whole numbers of clicks and rows, so there are few of them: of
the order of n^(2/3) in a range of n rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscore import storage


def pool_numbers(clicks: list[int], rows: list[int]) -> np.ndarray:
    """The number of the pool that each place belongs to, for places in order of their score."""
    pools: list[tuple[int, int, int]] = []  # clicks, rows, places
    for c, n in zip(clicks, rows):
        places = 1
        while pools and pools[-1][0] * n >= c * pools[-1][1]:
            before = pools.pop()
            c, n, places = c + before[0], n + before[1], places + before[2]
        pools.append((c, n, places))
    return np.repeat(np.arange(len(pools)), [places for _, _, places in pools])


def isotonic_fit(counts: DataFrame, group: str = "run_id", score: str = "probability", clicks: str = "pos",
                 rows: str = "cnt") -> DataFrame:
    """Add ``calibrated``, the fitted click share, to a table with one row per (group, score) and its counts."""
    ordered = counts.select(F.col(group).alias("g"), F.col(score).alias("s"), F.col(clicks).alias("c"), F.col(rows).alias("n"))
    ranged = ordered.repartitionByRange("g", "s").sortWithinPartitions("g", "s").withColumn("part", F.spark_partition_id())

    def pool_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = list(batches)
        if found:
            for _, one in pd.concat(found).groupby("g", dropna=False, sort=False):
                yield one.assign(pool=pool_numbers(one["c"].tolist(), one["n"].tolist()))

    def pool_group(one: pd.DataFrame) -> pd.DataFrame:
        one = one.sort_values("low")
        pools = one.groupby(pool_numbers(one["c"].tolist(), one["n"].tolist()))
        return one.assign(calibrated=pools["c"].transform("sum") / pools["n"].transform("sum"))[["g", "part", "pool", "calibrated"]]

    kind = counts.schema[group].dataType.simpleString()
    placed = storage.materialize(ranged.mapInPandas(
        pool_range, f"g {kind}, s double, c bigint, n bigint, part int, pool bigint"))
    pools = placed.groupBy("g", "part", "pool").agg(F.min("s").alias("low"), F.sum("c").alias("c"), F.sum("n").alias("n"))
    fitted = pools.groupBy("g").applyInPandas(pool_group, f"g {kind}, part int, pool bigint, calibrated double")
    # A range's number and a pool's tell groups apart only together with the group.
    return placed.join(fitted.withColumnRenamed("g", "of"), ["part", "pool"]).where(F.col("g").eqNullSafe(F.col("of"))).select(
        F.col("g").alias(group), F.col("s").alias(score), F.col("n").alias(rows), F.col("c").alias(clicks), "calibrated")
