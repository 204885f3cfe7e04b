"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscore.storage import Stages


def number_within(df: DataFrame, key: str, name: str, stages: Stages) -> DataFrame:
    """``df`` with the column ``name``: 0, 1, 2, ... within each value of ``key`` (not null).

    The rows are written once, with the partition they came from. They are then
    counted within (key, partition), and each partition starts where those
    before it end. No task sees more of a key than one partition held.
    """
    placed = stages.write(f"to-number-{name}", df.withColumns({
        "_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id(),
    }))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part", key).agg(F.count("*").alias("_rows")).select(
        "_part", key, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    local = F.row_number().over(Window.partitionBy("_part", key).orderBy("_at")) - 1
    return (
        placed.withColumn("_local", local).join(starts, ["_part", key])
        .withColumn(name, F.col("_start") + F.col("_local"))
        .drop("_part", "_at", "_local", "_start")
    )
