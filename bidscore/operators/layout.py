"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def by_request(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Training rows dealt out by request id and in its order, whatever the layout of their files.

    Estimators sample by partition and position, so the same table, settings and
    number of partitions give the same model. ``partitions`` defaults to the
    session's number of shuffle partitions.
    """
    count = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(count, "request_id").sortWithinPartitions("request_id")
