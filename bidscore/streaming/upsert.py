"""A request table keyed by request_id that arriving batches merge into.

A merge only adds files: the batch, reduced to one row per id. Reading reduces
all batches to one row per id in the same way (first by event time, then bid
floor, nulls last). No merge rewrites or removes what is there, so one that
stops half way loses nothing, and batches may be applied again or in any order.
``compact`` writes the reduced table to a new folder, to go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscore.operators.dedup import dedup_requests


def merge_batch(spark: SparkSession, batch: DataFrame, table_path: str) -> None:
    """Merge one batch of request rows into the keyed table at ``table_path``."""
    dedup_requests(batch).write.mode("append").parquet(table_path)


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged table, one row per request_id."""
    return dedup_requests(spark.read.parquet(table_path))


def compact(spark: SparkSession, table_path: str, new_path: str) -> None:
    """Write the merged table to ``new_path``, which must not exist yet. The old folder stays as it is."""
    read_table(spark, table_path).write.mode("errorifexists").parquet(new_path)
