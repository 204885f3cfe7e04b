"""The experiment log: one row per training run, with its parameters and
hold-out metrics, kept as a Parquet table partitioned by run id.

Writing uses dynamic partition overwrite: a write replaces exactly the run ids
it carries and leaves every other run alone. Logging a run again, or re-running
a job after a stop, therefore leaves one row per run id; there is no
read-modify-write of the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from bidscore import storage

LOG_COLUMNS = ["run_id", "model", "params", "features", "tp", "fp", "fn", "tn", "accuracy", "precision",
               "recall", "f1", "auc_hard", "auc"]

LOG_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ["model", "params", "features"]]
    + [StructField(c, LongType()) for c in ["tp", "fp", "fn", "tn"]]
    + [StructField(c, DoubleType()) for c in ["accuracy", "precision", "recall", "f1", "auc_hard", "auc"]]
    + [StructField("logged_at", TimestampType()), StructField("run_id", StringType())]
)


def decimal_text(c: Column) -> Column:
    """Shortest decimal text of a double with at least one fractional digit
    (0.0, 0.01, 0.55); very small or large values avoid exponent notation."""
    plain = c.cast("string")
    exact = F.regexp_replace(F.regexp_replace(c.cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0")
    return F.when(c.isNull(), F.lit(None)).when(
        (c == 0) | ((F.abs(c) >= 1e-3) & (F.abs(c) < 1e7)), plain
    ).otherwise(exact)


def forest_params_text(impurity: Column, depth: Column, trees: Column, bins: Column) -> Column:
    return F.concat(
        F.lit("impurity="), impurity, F.lit(",maxDepth="), depth.cast("string"),
        F.lit(",numTrees="), trees.cast("string"), F.lit(",maxBins="), bins.cast("string"),
    )


def logistic_params_text(max_iter: Column, reg_param: Column, threshold: Column) -> Column:
    return F.concat(
        F.lit("maxIter="), max_iter.cast("string"), F.lit(",regParam="), decimal_text(reg_param),
        F.lit(",threshold="), decimal_text(threshold),
    )


def params_text() -> Column:
    """Parameter text of a model_runs row, by its model kind."""
    return F.when(
        F.col("model") == "random_forest",
        forest_params_text(F.col("forest.impurity"), F.col("forest.max_depth"), F.col("forest.num_trees"),
                           F.col("forest.max_bins")),
    ).otherwise(
        logistic_params_text(F.col("logistic.max_iter"), F.col("logistic.reg_param"), F.col("logistic.threshold"))
    )


def entries_from_runs(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Log rows for registered runs that have hold-out metrics."""
    j = runs.join(metrics, "run_id")
    return j.select(
        "run_id", "model", params_text().alias("params"), F.array_join("features", ",").alias("features"),
        "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1", "auc_hard", "auc",
    )


def default_log_path(spark: SparkSession) -> str:
    return storage.stable_dir(spark, "experiment_log")


def merge_into_log(entries: DataFrame, path: str) -> None:
    """Insert or replace the runs of ``entries`` in the log at ``path``."""
    rows = entries.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA.fields if f.name not in ("logged_at", "run_id")],
        F.current_timestamp().alias("logged_at"),
        F.col("run_id").cast("string").alias("run_id"),
    )
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(path)
