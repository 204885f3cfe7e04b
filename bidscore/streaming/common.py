"""Shared pieces of the streaming jobs: sources with declared schemas, replay-safe
batch sinks and running a query until its input is drained.

Progress lives in each query's checkpoint folder. Sinks are either Spark's file
sink (exactly-once through its commit log) or ``foreachBatch`` writers that put
batch ``N`` into partition ``batch_id=N`` with dynamic partition overwrite, so a
batch replayed after a failure replaces its own earlier output instead of
adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from bidscore import schema

LINES_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])
UNLABELED_SCHEMA = StructType(
    [StructField(n, t) for n, t in schema.REQUEST_FIELDS if n != "label"] + [StructField("impid", StringType())]
)


def parquet_stream(spark: SparkSession, source_dir: str, row_schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing anywhere under ``source_dir`` with a
    declared schema (no schema inference, no partition discovery)."""
    reader = spark.readStream.schema(row_schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def write_batch_partition(batch: DataFrame, batch_id: int, path: str, extra_partitions: tuple[str, ...] = ()) -> None:
    """Write one micro-batch under ``batch_id=N``, replacing any earlier attempt."""
    from pyspark.sql import functions as F

    (
        batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *extra_partitions)
        .parquet(path)
    )


def run_until_drained(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to process everything and stop."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not drain in {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")
