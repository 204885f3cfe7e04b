"""Running totals within a group without putting the whole group in one task.

A window ``PARTITION BY group ORDER BY value`` sends every row of a group to a
single task, and one model run may hold a third of all scored rows. Instead,
the rows are range-partitioned by group and value, which cuts large groups into
several ranges, and written once with the number of their range. Running sums
are taken inside each (group, range), and each range adds the exact total of the
ranges before it. That table of totals has one row for each group and range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscore import storage


def running_totals(
    df: DataFrame,
    group: str,
    order: str,
    values: Sequence[str],
    descending: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add two columns for each value column ``v``: ``cum_<v>``, its sum over the rows
    of the group whose ``order`` is at or before this row's (ascending, or
    descending when asked), and ``total_<v>``, its sum over the whole group.

    ``df`` must hold one row per (group, order). Pass a written table, since
    finding the ranges reads it once more. ``partitions`` defaults to the
    session's number of shuffle partitions.
    """
    by = F.col(order).desc() if descending else F.col(order).asc()
    keys = [F.col(group), by]
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    placed = storage.materialize(ranged.withColumn("_range", F.spark_partition_id()))

    inside = Window.partitionBy(group, "_range").orderBy(by).rowsBetween(Window.unboundedPreceding, 0)
    within = placed.select("*", *[F.sum(v).over(inside).alias(f"_in_{v}") for v in values])

    before = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_at")).agg(
        *[F.sum(v).alias(f"_sum_{v}") for v in values])
    offsets = sums.select(
        "_group",
        "_at",
        *[F.coalesce(F.sum(f"_sum_{v}").over(before), F.lit(0)).alias(f"_before_{v}") for v in values],
        *[F.sum(f"_sum_{v}").over(Window.partitionBy("_group")).alias(f"total_{v}") for v in values],
    )
    joined = within.join(offsets, (F.col("_range") == F.col("_at")) & F.col(group).eqNullSafe(F.col("_group")))
    return joined.select(
        *df.columns,
        *[(F.col(f"_in_{v}") + F.col(f"_before_{v}")).alias(f"cum_{v}") for v in values],
        *[f"total_{v}" for v in values],
    )
