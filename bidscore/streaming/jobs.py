"""Streaming jobs over arriving request lines and request rows.

Every job takes a source folder, an output folder and a checkpoint folder, and
can run continuously (``trigger_available_now=False``) or drain what has
arrived and stop (the default), resuming from its checkpoint on the next run.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidscore import schema
from bidscore.functions import encoders as enc
from bidscore.plans.scoring import delivery_rows
from bidscore.sources import csv_io
from bidscore.sources.json_lines import parse_request_lines
from bidscore.streaming.common import (
    LINES_SCHEMA,
    UNLABELED_SCHEMA,
    parquet_stream,
    write_batch_partition,
)

WINDOW = "10 minutes"


def _trigger(writer, available_now: bool, interval: str = "10 seconds"):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def ingest_lines(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Parse arriving JSON lines; each micro-batch writes valid rows and
    quarantined lines (with their reason) under ``output_dir/lines``,
    partitioned by batch and status, replacing a replayed batch's output."""
    lines = parquet_stream(spark, source_dir, LINES_SCHEMA, max_files_per_trigger)
    target = f"{output_dir.rstrip('/')}/lines"

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_request_lines(batch).withColumn(
            "status", F.when(F.col("error").isNull(), F.lit("valid")).otherwise(F.lit("quarantined"))
        )
        write_batch_partition(parsed, batch_id, target, ("status",))

    writer = lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).queryName("ingest_request_lines").start()


def read_ingested(spark: SparkSession, output_dir: str, status: str = "valid") -> DataFrame:
    """Rows of an ingest stream's output with the given status."""
    rows = spark.read.parquet(f"{output_dir.rstrip('/')}/lines").where(F.col("status") == status)
    if status == "valid":
        return rows.select("line_id", "file_name", "line_no", *schema.REQUEST_COLUMNS)
    return rows.select("line_id", "file_name", "line_no", F.col("line").alias("text"), F.col("error").alias("reason"))


def score_requests(spark: SparkSession, model: PipelineModel, source_dir: str, output_dir: str, checkpoint_dir: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True,
                   threshold: float = 0.5) -> StreamingQuery:
    """Score arriving requests with a model loaded once; append delivery rows
    (predicted click first, raw columns, arrays as text) to a CSV folder."""
    requests = parquet_stream(spark, source_dir, UNLABELED_SCHEMA, max_files_per_trigger)
    scored = model.transform(requests.drop("label"))
    delivered = csv_io.csv_safe(
        scored.select(
            (F.element_at(vector_to_array("probability"), 2) > F.lit(float(threshold))).alias("label"),
            *[F.col(enc.ident(c)) for c in requests.columns if c != "label"],
        )
    )
    writer = (
        delivered.writeStream.format("csv")
        .options(**csv_io.WRITE_OPTIONS)
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _trigger(writer, available_now).queryName("score_requests").start()


BATCH_REPORT_DDL = "started_at timestamp, input_rows bigint, duration_ms bigint, batch_id bigint"


def score_requests_with_report(spark: SparkSession, model: PipelineModel, source_dir: str, output_dir: str,
                               report_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None,
                               available_now: bool = True, threshold: float = 0.5) -> StreamingQuery:
    """Score arriving requests as ``score_requests`` does, and keep a report of every batch.

    Each batch writes its scored rows and then its own row of the report, both
    under its batch id. A batch that runs again after a stop replaces what it
    wrote before, so no request is delivered or counted twice.
    """
    requests = parquet_stream(spark, source_dir, UNLABELED_SCHEMA, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        started, clock = dt.datetime.now(dt.timezone.utc), time.perf_counter()
        rows = batch.count()  # reads no column
        delivered = csv_io.csv_safe(delivery_rows(model, batch, threshold))
        delivered.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).write.mode("overwrite").options(
            **csv_io.WRITE_OPTIONS).option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").csv(output_dir)
        elapsed = max(1, round(1000 * (time.perf_counter() - clock)))
        if rows:
            row = batch.sparkSession.createDataFrame(
                [(started, rows, elapsed)], BATCH_REPORT_DDL.rpartition(",")[0])
            write_batch_partition(row.coalesce(1), batch_id, report_dir)

    writer = requests.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).queryName("score_requests_with_report").start()


def read_batch_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """One row per batch that took in requests: when it began, how many, how long until they were written, and the rate."""
    report = spark.read.schema(BATCH_REPORT_DDL).parquet(report_dir)
    return report.select("batch_id", "started_at", "input_rows", "duration_ms",
                         (1000 * F.col("input_rows") / F.col("duration_ms")).alias("rows_per_second"))


def event_time(col: str = "timestamp"):
    return F.timestamp_seconds(F.col(col))


def click_counts_by_window(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Requests and clicks per ten-minute event-time window and exchange code.

    No row is discarded for lateness, so windows stay open; each micro-batch
    writes the windows it changed (update mode), and the final table is each
    window's latest version (``read_window_counts``).
    """
    rows = parquet_stream(spark, source_dir, schema.REQUEST_SCHEMA, max_files_per_trigger).where(
        F.col("timestamp").isNotNull()
    )
    counts = rows.groupBy(
        F.window(event_time(), WINDOW).alias("w"), enc.exchange_code("exchange").alias("exchange")
    ).agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("label")).alias("clicks"))
    shaped = counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "exchange", "requests", "clicks"
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, batch_id, output_dir)

    writer = shaped.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).queryName("click_counts_by_window").start()


def read_window_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest version of every (window, exchange) row written by the stream."""
    versions = spark.read.parquet(output_dir)
    latest = versions.groupBy("window_start", "exchange").agg(
        F.max_by(F.struct("window_end", "requests", "clicks"), "batch_id").alias("v")
    )
    return latest.select("window_start", "v.window_end", "exchange", "v.requests", "v.clicks")


def late_aware_click_counts(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                            lateness: str = "1 hour", max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Requests and clicks per ten-minute window, closed by an event-time
    watermark: a window is written once, when the watermark passes its end,
    and rows arriving later than ``lateness`` behind the newest event time are
    discarded. State is bounded by the windows still open."""
    rows = parquet_stream(spark, source_dir, schema.REQUEST_SCHEMA, max_files_per_trigger).where(
        F.col("timestamp").isNotNull()
    ).withColumn("event_time", event_time())
    counts = rows.withWatermark("event_time", lateness).groupBy(F.window("event_time", WINDOW).alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("label")).alias("clicks")
    )
    shaped = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                           "requests", "clicks")
    writer = (
        shaped.writeStream.format("parquet").outputMode("append")
        .option("path", output_dir).option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now).queryName("late_aware_click_counts").start()


def dedup_requests(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Emit each request id once: seen ids are kept in checkpointed state, so a
    restart never emits an id again. The state holds every distinct id; on a
    cluster, a RocksDB state store keeps it off the heap."""
    rows = parquet_stream(spark, source_dir, schema.REQUEST_SCHEMA, max_files_per_trigger)
    first = rows.dropDuplicates(["request_id"])
    writer = (
        first.writeStream.format("parquet").outputMode("append")
        .option("path", output_dir).option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now).queryName("dedup_requests").start()
