"""Parquet table access by name inside a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscore import storage


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder; filters and projections push into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def results_dir(spark: SparkSession, tables_dir: str, name: str, purpose: str) -> str:
    """The lasting folder for what a job makes of one table, the same in every session until the table's files change."""
    return storage.stable_dir(spark, f"{purpose}/{storage.source_key(spark, table_path(tables_dir, name))}")
