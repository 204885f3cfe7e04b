"""Training jobs: fit the click forest or the weighted logistic model on the
request log, evaluate on the hash hold-out, save the model and log the run.

Each job returns one small row of results. The only data that reaches the
driver is that row, the click share used for class weights, and the fitted
model parameters.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from functools import partial, reduce
from itertools import product

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bidscore import schema, storage
from bidscore.functions import encoders as enc
from bidscore.operators import clean as C
from bidscore.operators import experiment_log as X
from bidscore.operators import features as FT
from bidscore.operators import metrics as M
from bidscore.operators import models as MD
from bidscore.operators.sampling import holdout_split
from bidscore.plans import sql_text as S
from bidscore.sources.tables import read_table, results_dir

RESULT_COLUMNS = ["test_rows", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1", "auc_hard", "auc"]
RESULT_DDL = ("test_rows bigint, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double, precision double, "
              "recall double, f1 double, auc_hard double, auc double")


def default_models_root(spark: SparkSession, tables_dir: str | None = None, table: str = "bid_requests") -> str:
    """Where models trained on this folder's request log, or on another of its tables, are kept.

    The folder's name stands for the table's files as they are now. Once they
    change, models of the old files are no longer found, and models of
    different data never replace each other.
    """
    if tables_dir is None:
        return storage.stable_dir(spark, "models")
    return results_dir(spark, tables_dir, table, "models")


def labelled_split(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labelled rows (repeats kept), split by the request-id hash hold-out."""
    labelled = MD.training_frame(C.select_model_columns(requests))
    return holdout_split(labelled)


def result_row(metrics: Row | None) -> Row:
    """The result columns of one evaluation; without labelled rows, zero counts and undefined metrics."""
    if metrics is None:
        return Row(**{k: (0 if k in ("test_rows", "tp", "fp", "fn", "tn") else None) for k in RESULT_COLUMNS})
    return Row(**{"test_rows": metrics["n"], **{k: metrics[k] for k in RESULT_COLUMNS if k != "test_rows"}})


def evaluate_scored(scored: DataFrame) -> Row:
    """Metrics of one scored hold-out (request_id, label, prediction, probability)."""
    return evaluate_together({"run": scored})["run"]


def evaluate_together(scored: dict[str, DataFrame]) -> dict[str, Row]:
    """Metrics of several scored hold-outs by name, from a single job over all of them."""
    every = reduce(DataFrame.unionByName, [
        rows.select("label", "probability", "prediction", F.lit(name).alias("run_id")) for name, rows in scored.items()])
    found = {row["run_id"]: row for row in M.evaluate(every).collect()}
    return {name: result_row(found.get(name)) for name in scored}


@contextmanager
def shared_features(requests: DataFrame, weighted: bool = False, partitions: int | None = None
                    ) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Feature rows of the training and the test side, computed once and kept while several models are fitted on them."""
    storage.checkpoint_root(requests.sparkSession)
    train, test = labelled_split(requests)
    if weighted:
        train = C.with_class_weights(train, C.click_share(train, MD.LABEL_CLASS), MD.LABEL_CLASS, MD.WEIGHT_COL)
    encoder = MD.fit_encoder(train)
    sides = [MD.by_request(MD.feature_rows(encoder, train), partitions).persist(StorageLevel.MEMORY_AND_DISK),
             MD.feature_rows(encoder, test).persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        yield sides[0], sides[1]
    finally:
        for side in sides:
            side.unpersist()


def score_features(model, test: DataFrame, threshold: float = 0.5) -> DataFrame:
    """label, probability and prediction of feature rows, by a fitted estimator."""
    return MD.score(model, test, threshold, keep=[F.col(MD.LABEL_CLASS).cast("int").alias("label")])


def score_holdout(model, test: DataFrame, threshold: float = 0.5) -> DataFrame:
    scored = MD.score(model, test, threshold, keep=[F.col("label").cast("int").alias("label")])
    return scored.persist(StorageLevel.MEMORY_AND_DISK)


def new_run_id(prefix: str) -> str:
    return f"{prefix}-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"


LOG_ENTRY_DDL = (
    "run_id string, model string, params string, features string, tp bigint, fp bigint, fn bigint, tn bigint, "
    "accuracy double, precision double, recall double, f1 double, auc_hard double, auc double"
)


def log_entry(run_id: str, model: str, params: str, slots, result: Row) -> tuple:
    return (run_id, model, params, ",".join(slots), *[result[k] for k in RESULT_COLUMNS[1:]])


def log_runs(spark: SparkSession, log_path: str | None, entries: list[tuple]) -> None:
    """Merge finished runs into the experiment log in one write."""
    X.merge_into_log(spark.createDataFrame(entries, LOG_ENTRY_DDL), log_path or X.default_log_path(spark))


def log_run(spark: SparkSession, log_path: str | None, run_id: str, model: str, params: str,
            slots, result: Row) -> None:
    log_runs(spark, log_path, [log_entry(run_id, model, params, slots, result)])


def fit_forest(train: DataFrame, params: MD.ForestParams = MD.ForestParams(),
               features: MD.FeatureSpec | None = None):
    if params.weighted:
        train = C.with_class_weights(train, C.click_share(train, MD.LABEL_CLASS), MD.LABEL_CLASS, MD.WEIGHT_COL)
    return MD.fit(train, MD.forest_estimator(params), features)


def fit_logistic(train: DataFrame, params: MD.LogisticParams = MD.LogisticParams(),
                 features: MD.FeatureSpec | None = None):
    weighted = C.with_class_weights(train, C.click_share(train, MD.LABEL_CLASS), MD.LABEL_CLASS, MD.WEIGHT_COL)
    return MD.fit(weighted, MD.logistic_estimator(params), features)


def train_forest_on(requests: DataFrame, params: MD.ForestParams = MD.ForestParams(), model_name: str | None =
                    schema.DEFAULT_MODEL_NAME, models_root: str | None = None, log_path: str | None = None,
                    run_id: str | None = None, label: str = "random_forest",
                    features: MD.FeatureSpec | None = None) -> DataFrame:
    """Fit, save, evaluate and log a forest on raw request rows; one result row.

    ``features`` chooses the slots and vocabularies (for example, leaving out
    ``type``, whose CLICK value leaks the label).
    """
    spark = requests.sparkSession
    features = features or MD.FeatureSpec()
    train, test = labelled_split(requests)
    model = fit_forest(train, params, features)
    if model_name:
        MD.save(model, models_root or default_models_root(spark), model_name)
    scored = score_holdout(model, test)
    try:
        result = evaluate_scored(scored)
    finally:
        scored.unpersist()
    log_run(spark, log_path, run_id or new_run_id("rf"), label, params.text(), features.slots, result)
    return spark.createDataFrame([(label, *[result[k] for k in RESULT_COLUMNS])], "model string, " + RESULT_DDL)


def train_forest(spark: SparkSession, tables_dir: str, model_name: str = schema.DEFAULT_MODEL_NAME,
                 models_root: str | None = None, log_path: str | None = None) -> DataFrame:
    """Train the click forest (entropy, depth 10, 50 trees, 110 bins, seed 42)."""
    return train_forest_on(read_table(spark, tables_dir, "bid_requests"), MD.ForestParams(), model_name,
                           models_root or default_models_root(spark, tables_dir), log_path)


def forest_weighted_fit(spark: SparkSession, tables_dir: str, models_root: str | None = None,
                        log_path: str | None = None) -> DataFrame:
    """Train the click forest with class weights from the training side."""
    return train_forest_on(read_table(spark, tables_dir, "bid_requests"), MD.ForestParams(weighted=True),
                           "randomForestWeightedModel", models_root or default_models_root(spark, tables_dir),
                           log_path, label="random_forest_weighted")


def train_logistic(spark: SparkSession, tables_dir: str, model_name: str = "logisticRegressionModel",
                   models_root: str | None = None, log_path: str | None = None,
                   predictions_dir: str | None = None) -> DataFrame:
    """Train the class-weighted logistic model (30 iterations, no penalty, threshold 0.55)."""
    return train_logistic_on(read_table(spark, tables_dir, "bid_requests"), model_name,
                             models_root or default_models_root(spark, tables_dir), log_path, predictions_dir)


def train_logistic_on(requests: DataFrame, model_name: str, models_root: str, log_path: str | None = None,
                      predictions_dir: str | None = None) -> DataFrame:
    """Fit, save, evaluate and log the logistic model on raw request rows; one result row.

    The hold-out's labels and predictions go to a CSV folder, ``predictions_dir``
    or ``holdout_predictions`` beside the model, in place of earlier ones.
    """
    spark = requests.sparkSession
    params = MD.LogisticParams()
    train, test = labelled_split(requests)
    model = fit_logistic(train, params)
    MD.save(model, models_root, model_name)
    scored = score_holdout(model, test, params.threshold)
    try:
        result = evaluate_scored(scored)
        out = predictions_dir or f"{MD.model_path(models_root, model_name)}/holdout_predictions"
        scored.select("label", "prediction").write.mode("overwrite").csv(out, header=True)
    finally:
        scored.unpersist()
    log_run(spark, log_path, new_run_id("lr"), "logistic_regression", params.text(), schema.FEATURE_SLOTS, result)
    intercept = float(MD.classifier(model).intercept)
    return spark.createDataFrame(
        [("logistic_regression", result["test_rows"], intercept, *[result[k] for k in RESULT_COLUMNS[1:]])],
        "model string, test_rows bigint, intercept double, " + RESULT_DDL.split(", ", 1)[1],
    )


def logistic_intercept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and the 33 coefficients of the logistic model, in slot order."""
    train, _ = labelled_split(read_table(spark, tables_dir, "bid_requests"))
    lr = MD.classifier(fit_logistic(train))
    rows = [("intercept", 0, float(lr.intercept))] + [
        (name, i + 1, float(v)) for i, (name, v) in enumerate(zip(schema.FEATURE_SLOTS, lr.coefficients.toArray()))
    ]
    return spark.createDataFrame(rows, "term string, slot int, value double")


def run_parallel(tasks, parallelism: int):
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(lambda t: t(), tasks))


FOREST_GRID = {"impurity": ["entropy"], "max_depth": [8, 9, 10], "num_trees": [48, 50, 52],
               "max_bins": [108, 110, 112]}


def forest_grid_search(spark: SparkSession, tables_dir: str, grid: dict | None = None, parallelism: int = 4,
                       log_path: str | None = None) -> DataFrame:
    """Fit and evaluate the forest at every grid point on one shared hold-out.

    All fits use the same feature rows, and all models are evaluated in one job.
    Grid points are fitted concurrently (each fit is itself a distributed job),
    as Spark's own tuning estimators do with their ``parallelism`` setting.
    """
    grid = grid or FOREST_GRID
    points = [MD.ForestParams(impurity=i, max_depth=d, num_trees=t, max_bins=b)
              for i, d, t, b in product(grid["impurity"], grid["max_depth"], grid["num_trees"], grid["max_bins"])]
    with shared_features(read_table(spark, tables_dir, "bid_requests")) as (train, test):
        models = run_parallel([partial(MD.forest_estimator(p).fit, train) for p in points], parallelism)
        results = evaluate_together({p.text(): score_features(m, test) for p, m in zip(points, models)})
    log_runs(spark, log_path, [
        log_entry(new_run_id("rf-grid"), "random_forest", p.text(), schema.FEATURE_SLOTS, results[p.text()])
        for p in points])
    rows = [Row(impurity=p.impurity, max_depth=p.max_depth, num_trees=p.num_trees, max_bins=p.max_bins,
                **results[p.text()].asDict()) for p in points]
    return spark.createDataFrame(
        rows, "impurity string, max_depth int, num_trees int, max_bins int, test_rows bigint, tp bigint, fp bigint, "
              "fn bigint, tn bigint, accuracy double, precision double, recall double, f1 double, auc_hard double, "
              "auc double")


LOGISTIC_GRID = {"max_iter": [30, 120], "reg_param": [0.0, 0.03], "threshold": [0.50, 0.54, 0.55]}


def logistic_grid_search(spark: SparkSession, tables_dir: str, grid: dict | None = None, parallelism: int = 4,
                         log_path: str | None = None) -> DataFrame:
    """Fit the weighted logistic model per (iterations, penalty) on shared feature
    rows. All thresholds of a fit use the same scored hold-out and score AUC."""
    grid = grid or LOGISTIC_GRID
    fits = [MD.LogisticParams(max_iter=m, reg_param=float(r)) for m, r in product(grid["max_iter"], grid["reg_param"])]
    thresholds = [float(t) for t in grid["threshold"]]
    with shared_features(read_table(spark, tables_dir, "bid_requests"), weighted=True) as (train, test):
        models = run_parallel([partial(MD.logistic_estimator(p).fit, train) for p in fits], parallelism)
        scored = reduce(DataFrame.unionByName, [
            score_features(m, test).withColumn("run_id", F.lit(p.text())) for p, m in zip(fits, models)])
        found = {(r["run_id"], r["threshold"]): r for r in M.evaluate_at(scored, thresholds).collect()}
    points = [(replace(p, threshold=t), result_row(found.get((p.text(), t)))) for p in fits for t in thresholds]
    log_runs(spark, log_path, [
        log_entry(new_run_id("lr-grid"), "logistic_regression", p.text(), schema.FEATURE_SLOTS, result)
        for p, result in points])
    return spark.createDataFrame(
        [Row(max_iter=p.max_iter, reg_param=p.reg_param, threshold=p.threshold, **result.asDict())
         for p, result in points],
        "max_iter int, reg_param double, threshold double, test_rows bigint, tp bigint, fp bigint, fn bigint, "
        "tn bigint, accuracy double, precision double, recall double, f1 double, auc_hard double, auc double")


def forest_fit_closed_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tree of depth one on the CLICK-type flag; its leaves give each flag
    value's click share, which the SQL statement states directly."""
    rows = read_table(spark, tables_dir, "bid_requests").where(F.col("label").isNotNull())
    data = rows.select(
        F.coalesce((F.col("type") == F.lit("CLICK")).cast("int"), F.lit(0)).alias("x"),
        F.col("label").cast("double").alias(MD.LABEL_CLASS),
    )
    assembler = VectorAssembler(inputCols=["x"], outputCol="features")
    rf = RandomForestClassifier(
        featuresCol="features", labelCol=MD.LABEL_CLASS, numTrees=1, maxDepth=1, bootstrap=False,
        featureSubsetStrategy="all", subsamplingRate=1.0, seed=42,
    ).fit(assembler.transform(data))
    # Score one row per flag value present, carrying that value's row count.
    per_x = data.groupBy("x").agg(F.count(F.lit(1)).alias("rows"))
    scored = MD.click_probability(rf.transform(assembler.transform(per_x)))
    return scored.select("x", "rows", "probability", "prediction")


FOREST_FIT_CLOSED_FORM_SQL = """
SELECT x, count(*) AS rows, avg(CAST(label AS DOUBLE)) AS probability,
       CASE WHEN avg(CAST(label AS DOUBLE)) > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM (SELECT CAST(coalesce(type = 'CLICK', false) AS INTEGER) AS x, label FROM bid_requests
      WHERE label IS NOT NULL)
GROUP BY x
"""


def logistic_fit_closed_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpenalised weighted logistic regression on one binary feature (the
    first known medium); its coefficients are weighted log-odds."""
    rows = read_table(spark, tables_dir, "bid_requests").where(F.col("label").isNotNull())
    data = rows.select(
        (F.expr(enc.media_code_sql("media")) == 1).cast("double").alias("x"),
        F.col("label").cast("double").alias(MD.LABEL_CLASS),
    )
    weighted = C.with_class_weights(data, C.click_share(data, MD.LABEL_CLASS), MD.LABEL_CLASS, MD.WEIGHT_COL)
    assembled = VectorAssembler(inputCols=["x"], outputCol="features").transform(weighted)
    lr = LogisticRegression(
        featuresCol="features", labelCol=MD.LABEL_CLASS, weightCol=MD.WEIGHT_COL, family="binomial",
        regParam=0.0, fitIntercept=True, tol=1e-12, maxIter=1000, standardization=False,
    ).fit(assembled)
    return spark.createDataFrame([(float(lr.intercept), float(lr.coefficients[0]))],
                                 "intercept double, coefficient double")


LOGISTIC_FIT_CLOSED_FORM_SQL = f"""
WITH r AS (SELECT CAST({S.media_code()} = 1 AS INTEGER) AS x, label FROM bid_requests WHERE label IS NOT NULL),
     b AS (SELECT count(*) FILTER (WHERE label) / CAST(count(*) AS DOUBLE) AS p FROM r),
     w AS (SELECT x, sum(CASE WHEN label THEN 1 - b.p ELSE 0 END) AS wc,
                  sum(CASE WHEN label THEN 0 ELSE b.p END) AS wn FROM r, b GROUP BY x),
     g AS (SELECT x, ln(wc / wn) AS g FROM w)
SELECT (SELECT g FROM g WHERE x = 0) AS intercept,
       (SELECT g FROM g WHERE x = 1) - (SELECT g FROM g WHERE x = 0) AS coefficient
"""


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 33 cleaned model inputs of each request as one array of doubles."""
    cleaned = C.clean_requests(read_table(spark, tables_dir, "bid_requests"))
    return FT.assemble_features(cleaned)


ASSEMBLE_FEATURES_SQL = (
    "WITH c AS (" + S.cleaned_requests_cte() + ") SELECT request_id, ["
    + ", ".join(f'CAST("{s}" AS DOUBLE)' for s in schema.FEATURE_SLOTS)
    + "] AS features FROM c"
)

