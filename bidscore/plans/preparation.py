"""Preparation jobs over the request log: projections, class filters and balance,
imputation, the cleaned model table, bounded slices, the hold-out split,
row ids, deduplication and joining predictions back to requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscore import schema, storage
from bidscore.operators import clean as C
from bidscore.operators import dedup as D
from bidscore.operators import joins as J
from bidscore.operators import sampling as SMP
from bidscore.plans import sql_text as S
from bidscore.sources.tables import read_table


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bid_requests")


def select_model_columns(spark: SparkSession, tables_dir: str, scoring: bool = False) -> DataFrame:
    """The key and the model's input columns, by case-insensitive name."""
    return C.select_model_columns(_requests(spark, tables_dir), scoring=scoring)


SELECT_MODEL_COLUMNS_SQL = (
    'SELECT request_id, "appOrSite", bidfloor, "timestamp", os, size, label, type, interests, media, exchange '
    "FROM bid_requests"
)


def filter_by_label(spark: SparkSession, tables_dir: str, label: bool = False) -> DataFrame:
    """Every request of one class (non-clicks by default), all columns."""
    return C.filter_by_label(_requests(spark, tables_dir), label)


FILTER_BY_LABEL_SQL = "SELECT * FROM bid_requests WHERE label = false"


def column_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means and non-null counts of bid floor and request time, in one pass."""
    return C.column_means(_requests(spark, tables_dir)).select(
        "bidfloor_mean", "bidfloor_count", "timestamp_mean", "timestamp_count"
    )


COLUMN_MEANS_SQL = (
    'SELECT avg(bidfloor) AS bidfloor_mean, count(bidfloor) AS bidfloor_count, '
    'CAST(avg("timestamp") AS DOUBLE) AS timestamp_mean, count("timestamp") AS timestamp_count FROM bid_requests'
)


def impute_bidfloor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bid floor with nulls filled by the mean floor of the input."""
    return C.impute_bidfloor(_requests(spark, tables_dir))


IMPUTE_BIDFLOOR_SQL = (
    "SELECT request_id, bidfloor, coalesce(bidfloor, (SELECT avg(bidfloor) FROM bid_requests)) AS bidfloor_filled "
    "FROM bid_requests"
)


def impute_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request time with nulls filled by the mean time, truncated to seconds."""
    return C.impute_timestamp(_requests(spark, tables_dir))


IMPUTE_TIMESTAMP_SQL = (
    'SELECT request_id, "timestamp", coalesce("timestamp", (SELECT CAST(trunc(avg("timestamp")) AS BIGINT) '
    'FROM bid_requests)) AS timestamp_filled FROM bid_requests'
)


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows, non-clicks and the click share."""
    return C.class_balance(_requests(spark, tables_dir))


CLASS_BALANCE_SQL = """
SELECT n, neg, CASE WHEN n = 0 THEN NULL ELSE (n - neg) / CAST(n AS DOUBLE) END AS p
FROM (SELECT count(label) AS n, count(*) FILTER (WHERE NOT label) AS neg FROM bid_requests)
"""


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labelled request, a weight that equalises the two classes' totals."""
    return C.class_weights(_requests(spark, tables_dir))


CLASS_WEIGHTS_SQL = """
WITH b AS (SELECT (count(label) - count(*) FILTER (WHERE NOT label)) / CAST(count(label) AS DOUBLE) AS p
           FROM bid_requests)
SELECT request_id, CAST(label AS INTEGER) AS label,
       CASE WHEN label THEN 1 - b.p ELSE b.p END AS "classWeightCol"
FROM bid_requests, b WHERE label IS NOT NULL
"""


def clean_request_log(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the cleaned model table (with its two means beside it) and return it."""
    requests = _requests(spark, tables_dir)
    out = output_dir or storage.work_dir(spark, "requests_clean")
    write_clean_table(requests, out)
    return spark.read.parquet(f"{out}/rows").select(*C.CLEAN_COLUMNS)


def write_clean_table(requests: DataFrame, output_dir: str, means: C.Means | None = None) -> C.Means:
    """Clean ``requests`` into ``output_dir/rows`` and store the means in ``output_dir/means``."""
    spark = requests.sparkSession
    means = (means or C.fit_means(requests)).require()
    C.clean_requests(requests, means).write.mode("overwrite").parquet(f"{output_dir}/rows")
    spark.createDataFrame(
        [(float(means.bidfloor), int(means.timestamp))], "bidfloor_mean double, timestamp_mean bigint"
    ).coalesce(1).write.mode("overwrite").parquet(f"{output_dir}/means")
    return means


CLEAN_REQUEST_LOG_SQL = (
    'WITH c AS (' + S.cleaned_requests_cte() + ') SELECT request_id, "appOrSite", bidfloor, "timestamp", os, size, '
    "label, type, interests, media, exchange, "
    + ", ".join(f'"IAB{i}"' for i in schema.INTEREST_CATEGORIES)
    + " FROM c"
)


def limit_rows(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The n requests with the smallest request ids."""
    return SMP.limit_rows(_requests(spark, tables_dir), n)


LIMIT_ROWS_SQL = "SELECT * FROM bid_requests ORDER BY request_id LIMIT 1000"


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's side of the 80/20 hash hold-out."""
    return _requests(spark, tables_dir).select("request_id", SMP.holdout_side().alias("side"))


HOLDOUT_SPLIT_SQL = f"SELECT request_id, {S.split_side()} AS side FROM bid_requests"


def assign_row_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique, materialised 64-bit row ids for the keyless scoring batch."""
    return SMP.assign_row_id(read_table(spark, tables_dir, "unlabeled_requests"))


def dedup_requests(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write one row per request_id (and a report of removed rows) and return
    the written table."""
    out = output_dir or storage.work_dir(spark, "requests_dedup")
    write_deduplicated(_requests(spark, tables_dir), out)
    return spark.read.parquet(f"{out}/rows")


def write_deduplicated(requests: DataFrame, output_dir: str) -> dict[str, int]:
    """Deduplicate into ``output_dir/rows``; write the input, kept and removed
    row counts to ``output_dir/report`` and return them."""
    spark = requests.sparkSession
    single, others = D.split_by_repeats(requests)
    single.unionByName(D.dedup_requests(others)).write.mode("overwrite").parquet(f"{output_dir}/rows")
    total = requests.count()
    kept = spark.read.parquet(f"{output_dir}/rows").count()
    report = {"input_rows": total, "kept_rows": kept, "removed_rows": total - kept}
    summary = spark.createDataFrame([tuple(report.values())], "input_rows bigint, kept_rows bigint, removed_rows bigint")
    summary.coalesce(1).write.mode("overwrite").parquet(f"{output_dir}/report")
    return report


DEDUP_REQUESTS_SQL = """
SELECT * EXCLUDE (pick) FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id
                               ORDER BY "timestamp" ASC NULLS LAST, bidfloor ASC NULLS LAST) AS pick
  FROM bid_requests) WHERE pick = 1
"""


def attach_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out predictions joined back to their raw requests."""
    scores = read_table(spark, tables_dir, "holdout_scores").select("run_id", "request_id", "prediction", "probability")
    return J.attach_predictions(scores, _requests(spark, tables_dir))


ATTACH_PREDICTIONS_SQL = """
SELECT s.run_id, s.request_id, s.prediction, s.probability, r."appOrSite", r.bidfloor, r."timestamp", r.os,
       r.size, r.type, r.interests, r.media, r.exchange, r.publisher, r.label
FROM holdout_scores s LEFT JOIN bid_requests r ON s.request_id = r.request_id
"""


def shape_output(spark: SparkSession, tables_dir: str, run_id: str = "rf-031") -> DataFrame:
    """One run's predictions shaped for delivery."""
    scores = read_table(spark, tables_dir, "holdout_scores").where(F.col("run_id") == run_id)
    joined = J.attach_predictions(scores.select("run_id", "request_id", "prediction", "probability"),
                                  _requests(spark, tables_dir))
    return J.shape_output(joined)


SHAPE_OUTPUT_SQL = f"""
SELECT {S.prediction_to_boolean("s.prediction")} AS label, s.request_id, r."appOrSite", r.bidfloor, r."timestamp",
       r.os, {S.array_to_text("r.size")} AS size, r.type, r.interests, r.media, r.exchange, r.publisher
FROM holdout_scores s LEFT JOIN bid_requests r ON s.request_id = r.request_id
WHERE s.run_id = 'rf-031'
"""
