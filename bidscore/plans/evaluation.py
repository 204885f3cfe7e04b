"""Evaluation jobs over logged hold-out predictions (holdout_scores) and the run
registry (model_runs): confusion counts, per-class metrics, ROC areas, sweeps,
curves, calibration, lift, the experiment log and run comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidscore.operators import experiment_log as X
from bidscore.operators import metrics as M
from bidscore.operators.clean import code_columns_sql
from bidscore.operators.run_pairs import compare_pairs
from bidscore.operators.segments import quality_by_segment
from bidscore.plans import sql_text as S
from bidscore.sources.tables import read_table


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.distinct_scores(read_table(spark, tables_dir, "holdout_scores"))


# Shared SQL pieces: distinct rows, confusion counts and the exact ROC area.
_DISTINCT = "d AS (SELECT DISTINCT * FROM holdout_scores)"
_COUNTS = """cnt AS (
  SELECT run_id, count(*) AS n,
         count(*) FILTER (WHERE label = 1 AND prediction = 1.0) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1.0) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0.0) AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 0.0) AS tn
  FROM d WHERE label IS NOT NULL GROUP BY run_id)"""
_RATIOS = """met AS (
  SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) END AS f1,
            CASE WHEN pn + rn > 0 THEN 2 * pn * rn / (pn + rn) END AS f1_nonclick
  FROM (SELECT *, CASE WHEN n > 0 THEN (tp + tn) / CAST(n AS DOUBLE) END AS accuracy,
               CASE WHEN tp + fp > 0 THEN tp / CAST(tp + fp AS DOUBLE) END AS p,
               CASE WHEN tp + fn > 0 THEN tp / CAST(tp + fn AS DOUBLE) END AS r,
               CASE WHEN tn + fn > 0 THEN tn / CAST(tn + fn AS DOUBLE) END AS pn,
               CASE WHEN tn + fp > 0 THEN tn / CAST(tn + fp AS DOUBLE) END AS rn
        FROM cnt))"""
_AUC = """s AS (
  SELECT run_id, probability, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM d WHERE label IS NOT NULL AND probability IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY probability
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s),
a AS (SELECT run_id, sum(pos) * sum(neg) AS pairs,
             CASE WHEN sum(pos) * sum(neg) > 0
                  THEN sum(pos * (below + 0.5 * neg)) / CAST(sum(pos) * sum(neg) AS DOUBLE) END AS auc
      FROM c GROUP BY run_id)"""


def evaluate_holdout_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: confusion counts and every quality metric, nulls where undefined."""
    return M.evaluate(_scores(spark, tables_dir))


EVALUATE_HOLDOUT_RUNS_SQL = f"""
WITH {_DISTINCT}, {_COUNTS}, {_RATIOS}, {_AUC}
SELECT met.run_id, n, tp, fp, fn, tn, accuracy, p AS precision, r AS recall, f1, pn AS precision_nonclick,
       rn AS recall_nonclick, f1_nonclick, (r + rn) / 2 AS auc_hard, a.auc
FROM met LEFT JOIN a ON met.run_id = a.run_id
"""


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four cells per run: (actual, predicted) in {0,1} x {0,1}, zeros included."""
    counts = M.confusion_counts(_scores(spark, tables_dir))
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("count")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("count")),
    )
    return counts.select("run_id", F.inline(cells))


CONFUSION_MATRIX_SQL = f"""
WITH {_DISTINCT}, {_COUNTS}
SELECT run_id, 0 AS actual, 0 AS predicted, tn AS count FROM cnt UNION ALL
SELECT run_id, 0, 1, fp FROM cnt UNION ALL
SELECT run_id, 1, 0, fn FROM cnt UNION ALL
SELECT run_id, 1, 1, tp FROM cnt
"""


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted hold-out accuracy per run."""
    return M.with_count_metrics(M.confusion_counts(_scores(spark, tables_dir))).select("run_id", "n", "accuracy")


ACCURACY_SQL = f"WITH {_DISTINCT}, {_COUNTS}, {_RATIOS} SELECT run_id, n, accuracy FROM met"


def _by_class(spark: SparkSession, tables_dir: str, click: str, nonclick: str, name: str) -> DataFrame:
    m = M.with_count_metrics(M.confusion_counts(_scores(spark, tables_dir)))
    pairs = F.array(
        F.struct(F.lit(1).alias("class"), F.col(click).alias(name)),
        F.struct(F.lit(0).alias("class"), F.col(nonclick).alias(name)),
    )
    return m.select("run_id", F.inline(pairs))


def precision_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision of clicks (class 1) and non-clicks (class 0) per run."""
    return _by_class(spark, tables_dir, "precision", "precision_nonclick", "precision")


PRECISION_BY_CLASS_SQL = f"""
WITH {_DISTINCT}, {_COUNTS}, {_RATIOS}
SELECT run_id, 1 AS class, p AS precision FROM met UNION ALL SELECT run_id, 0, pn FROM met
"""


def recall_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall of clicks (class 1) and non-clicks (class 0) per run."""
    return _by_class(spark, tables_dir, "recall", "recall_nonclick", "recall")


RECALL_BY_CLASS_SQL = f"""
WITH {_DISTINCT}, {_COUNTS}, {_RATIOS}
SELECT run_id, 1 AS class, r AS recall FROM met UNION ALL SELECT run_id, 0, rn FROM met
"""


def f1_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F1 of clicks (class 1) and non-clicks (class 0) per run."""
    return _by_class(spark, tables_dir, "f1", "f1_nonclick", "f1")


F1_BY_CLASS_SQL = f"""
WITH {_DISTINCT}, {_COUNTS}, {_RATIOS}
SELECT run_id, 1 AS class, f1 FROM met UNION ALL SELECT run_id, 0, f1_nonclick FROM met
"""


def roc_auc_hard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area of the hard 0/1 prediction, i.e. balanced accuracy, per run."""
    m = M.with_count_metrics(M.confusion_counts(_scores(spark, tables_dir)))
    return m.select("run_id", "auc_hard")


ROC_AUC_HARD_SQL = f"WITH {_DISTINCT}, {_COUNTS}, {_RATIOS} SELECT run_id, (r + rn) / 2 AS auc_hard FROM met"


def roc_auc_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area of the click probabilities per run, ties counting one half."""
    return M.roc_auc(_scores(spark, tables_dir))


ROC_AUC_BY_SCORE_SQL = f"WITH {_DISTINCT}, {_AUC} SELECT run_id, pairs, auc FROM a"


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheap ROC area estimate per run from probabilities binned by the run's quantiles."""
    return M.approx_auc(_scores(spark, tables_dir))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, precision and recall at thresholds 0.00 .. 1.00 per run."""
    return M.threshold_sweep(_scores(spark, tables_dir))


THRESHOLD_SWEEP_SQL = """
WITH d AS (SELECT DISTINCT * FROM holdout_scores WHERE label IS NOT NULL AND probability IS NOT NULL),
     t AS (SELECT CAST(range AS DOUBLE) / 100 AS threshold FROM range(0, 101)),
     g AS (SELECT run_id, threshold,
                  count(*) FILTER (WHERE label = 1 AND probability > threshold) AS tp,
                  count(*) FILTER (WHERE label = 0 AND probability > threshold) AS fp,
                  count(*) FILTER (WHERE label = 1 AND NOT probability > threshold) AS fn,
                  count(*) FILTER (WHERE label = 0 AND NOT probability > threshold) AS tn
           FROM d, t GROUP BY 1, 2)
SELECT run_id, threshold, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / CAST(tp + fp AS DOUBLE) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / CAST(tp + fn AS DOUBLE) END AS recall
FROM g
"""


def score_curve_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC and precision-recall points at every distinct probability per run."""
    return M.curve_points(_scores(spark, tables_dir))


SCORE_CURVE_POINTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM holdout_scores WHERE label IS NOT NULL AND probability IS NOT NULL),
     s AS (SELECT run_id, probability, count(*) FILTER (WHERE label = 1) AS pos,
                  count(*) FILTER (WHERE label = 0) AS neg FROM d GROUP BY 1, 2),
     c AS (SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn,
                  sum(pos) OVER (PARTITION BY run_id) AS P, sum(neg) OVER (PARTITION BY run_id) AS N
           FROM s WINDOW w AS (PARTITION BY run_id ORDER BY probability DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT run_id, probability AS threshold, CAST(cp + cn AS BIGINT) AS at_or_above,
       CASE WHEN P > 0 THEN cp / CAST(P AS DOUBLE) END AS tpr,
       CASE WHEN N > 0 THEN cn / CAST(N AS DOUBLE) END AS fpr,
       cp / CAST(cp + cn AS DOUBLE) AS precision
FROM c
"""


def calibration_by_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean probability against click share in ten probability bins per run."""
    return M.calibration(_scores(spark, tables_dir))


CALIBRATION_BY_BIN_SQL = """
WITH d AS (SELECT DISTINCT * FROM holdout_scores WHERE label IS NOT NULL AND probability IS NOT NULL)
SELECT run_id, CAST(least(floor(probability * 10), 9) AS INTEGER) AS bin, count(*) AS rows,
       avg(probability) AS mean_probability, avg(CAST(label AS DOUBLE)) AS click_share
FROM d GROUP BY 1, 2
"""


def log_loss_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean logistic loss of the click probabilities per run."""
    return M.log_loss(_scores(spark, tables_dir))


LOG_LOSS_BY_RUN_SQL = """
WITH d AS (SELECT DISTINCT * FROM holdout_scores WHERE label IS NOT NULL AND probability IS NOT NULL),
     q AS (SELECT run_id, label, least(greatest(probability, 1e-15), 1 - 1e-15) AS q FROM d)
SELECT run_id, count(*) AS rows, avg(-(label * ln(q) + (1 - label) * ln(1 - q))) AS log_loss FROM q GROUP BY 1
"""


def lift_by_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click concentration among the highest-scored tenths of each run."""
    return M.lift_by_decile(_scores(spark, tables_dir))


LIFT_BY_DECILE_SQL = """
WITH d AS (SELECT DISTINCT * FROM holdout_scores WHERE label IS NOT NULL AND probability IS NOT NULL),
     r AS (SELECT *, rank() OVER (PARTITION BY run_id ORDER BY probability DESC) AS rk,
                  count(*) OVER (PARTITION BY run_id) AS n,
                  sum(label) OVER (PARTITION BY run_id) AS P FROM d)
SELECT run_id, CAST(ceil(10.0 * rk / n) AS INTEGER) AS decile, count(*) AS rows, CAST(sum(label) AS BIGINT) AS clicks,
       sum(label) / CAST(count(*) AS DOUBLE) AS click_share,
       CASE WHEN max(P) > 0 THEN (sum(label) / CAST(count(*) AS DOUBLE)) / (max(P) / CAST(max(n) AS DOUBLE)) END AS lift
FROM r GROUP BY 1, 2
"""


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_runs")


def run_leaderboard(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """Best runs of each model kind by hard-label AUC, then score AUC, then run id.

    One row per run is ranked, and each model's window holds only its runs.
    """
    metrics = M.evaluate(_scores(spark, tables_dir))
    runs = _runs(spark, tables_dir).select("run_id", "model")
    j = metrics.join(runs, "run_id")
    w = Window.partitionBy("model").orderBy(
        F.col("auc_hard").desc_nulls_last(), F.col("auc").desc_nulls_last(), F.col("run_id").asc()
    )
    ranked = j.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("model", "rank", "run_id", "auc_hard", "auc", "precision", "recall")


RUN_LEADERBOARD_SQL = f"""
WITH {_DISTINCT}, {_COUNTS}, {_RATIOS}, {_AUC},
     e AS (SELECT m.run_id, (r + rn) / 2 AS auc_hard, a.auc, p AS precision, r AS recall
           FROM met m LEFT JOIN a ON m.run_id = a.run_id),
     k AS (SELECT mr.model, e.*, CAST(row_number() OVER (PARTITION BY mr.model
             ORDER BY e.auc_hard DESC NULLS LAST, e.auc DESC NULLS LAST, e.run_id ASC) AS INTEGER) AS rank
           FROM e JOIN model_runs mr ON e.run_id = mr.run_id)
SELECT model, rank, run_id, auc_hard, auc, precision, recall FROM k WHERE rank <= 5
"""


def append_experiment_log(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Merge every run's parameters and metrics into the experiment log; return them."""
    entries = X.entries_from_runs(_runs(spark, tables_dir), M.evaluate(_scores(spark, tables_dir)))
    path = log_path or X.default_log_path(spark)
    X.merge_into_log(entries, path)
    return X.read_log(spark, path).join(entries.select("run_id"), "run_id", "left_semi").select(*X.LOG_COLUMNS)


APPEND_EXPERIMENT_LOG_SQL = f"""
WITH {_DISTINCT}, {_COUNTS}, {_RATIOS}, {_AUC}
SELECT mr.run_id, mr.model,
       CASE WHEN mr.model = 'random_forest'
            THEN 'impurity=' || mr.forest.impurity || ',maxDepth=' || mr.forest.max_depth || ',numTrees='
                 || mr.forest.num_trees || ',maxBins=' || mr.forest.max_bins
            ELSE 'maxIter=' || mr.logistic.max_iter || ',regParam=' || CAST(mr.logistic.reg_param AS VARCHAR)
                 || ',threshold=' || CAST(mr.logistic.threshold AS VARCHAR) END AS params,
       array_to_string(mr.features, ',') AS features,
       met.tp, met.fp, met.fn, met.tn, met.accuracy, met.p AS precision, met.r AS recall, met.f1,
       (met.r + met.rn) / 2 AS auc_hard, a.auc
FROM model_runs mr JOIN met ON mr.run_id = met.run_id LEFT JOIN a ON mr.run_id = a.run_id
"""


def compare_repeated_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of runs logged with identical settings and the spread of their hard-label AUC."""
    runs = _runs(spark, tables_dir).withColumn("params", X.params_text())
    metrics = M.with_count_metrics(M.confusion_counts(_scores(spark, tables_dir))).select("run_id", "auc_hard")
    j = runs.join(metrics, "run_id", "left")
    g = j.groupBy("model", "forest", "logistic", "features").agg(
        F.first("params").alias("params"),
        F.count(F.lit(1)).cast("int").alias("runs"),
        F.array_sort(F.collect_list("run_id")).alias("run_ids"),
        F.min("auc_hard").alias("min_auc_hard"),
        F.max("auc_hard").alias("max_auc_hard"),
    )
    return g.where(F.col("runs") >= 2).select("params", "runs", "run_ids", "min_auc_hard", "max_auc_hard")


COMPARE_REPEATED_RUNS_SQL = f"""
WITH {_DISTINCT}, {_COUNTS}, {_RATIOS},
     e AS (SELECT run_id, (r + rn) / 2 AS auc_hard FROM met),
     j AS (SELECT mr.*, e.auc_hard,
                  CASE WHEN mr.model = 'random_forest'
                       THEN 'impurity=' || mr.forest.impurity || ',maxDepth=' || mr.forest.max_depth
                            || ',numTrees=' || mr.forest.num_trees || ',maxBins=' || mr.forest.max_bins
                       ELSE 'maxIter=' || mr.logistic.max_iter || ',regParam='
                            || CAST(mr.logistic.reg_param AS VARCHAR)
                            || ',threshold=' || CAST(mr.logistic.threshold AS VARCHAR) END AS params
           FROM model_runs mr LEFT JOIN e ON mr.run_id = e.run_id)
SELECT first(params) AS params, CAST(count(*) AS INTEGER) AS runs, list_sort(list(run_id)) AS run_ids,
       min(auc_hard) AS min_auc_hard, max(auc_hard) AS max_auc_hard
FROM j GROUP BY model, forest, logistic, features HAVING count(*) >= 2
"""


SEGMENT_FEATURES = ["appOrSite", "os", "size", "type", "media", "exchange"]


def holdout_quality_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which kinds of requests each run finds clicks for: hold-out quality per category code of the request."""
    codes = code_columns_sql()
    coded = read_table(spark, tables_dir, "bid_requests").select(
        "request_id", *[F.expr(codes[feature]).alias(feature) for feature in SEGMENT_FEATURES])
    return quality_by_segment(_scores(spark, tables_dir), coded, SEGMENT_FEATURES)


_SEGMENTS = " UNION ".join(
    f"SELECT request_id, '{feature}' AS feature, {code} AS code FROM bid_requests" for feature, code in [
        ("appOrSite", S.app_or_site_code()), ("os", S.os_code()), ("size", S.orientation_code()),
        ("type", S.type_code()), ("media", S.media_code()), ("exchange", S.exchange_code())])
HOLDOUT_QUALITY_BY_SEGMENT_SQL = f"""
WITH {_DISTINCT}, seg AS ({_SEGMENTS}),
     c AS (SELECT run_id, feature, code, count(*) AS n,
                  count(*) FILTER (WHERE label = 1 AND prediction = 1.0) AS tp,
                  count(*) FILTER (WHERE label = 0 AND prediction = 1.0) AS fp,
                  count(*) FILTER (WHERE label = 1 AND prediction = 0.0) AS fn,
                  count(*) FILTER (WHERE label = 0 AND prediction = 0.0) AS tn
           FROM d JOIN seg USING (request_id) WHERE label IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CASE WHEN tp + fp > 0 THEN tp / CAST(tp + fp AS DOUBLE) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / CAST(tp + fn AS DOUBLE) END AS recall
FROM c
"""


def compare_runs_on_shared_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two runs on the requests that both scored. Runs scored different parts of the hold-out, so their
    metrics alone don't say which is better."""
    return compare_pairs(read_table(spark, tables_dir, "holdout_scores"))


COMPARE_RUNS_ON_SHARED_REQUESTS_SQL = """
WITH d AS (SELECT DISTINCT run_id, request_id, prediction = label AS is_right FROM holdout_scores WHERE label IS NOT NULL),
pairs AS (
  SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS shared,
         count(*) FILTER (WHERE a.is_right AND b.is_right) AS both_right,
         count(*) FILTER (WHERE a.is_right AND NOT b.is_right) AS only_a_right,
         count(*) FILTER (WHERE NOT a.is_right AND b.is_right) AS only_b_right,
         count(*) FILTER (WHERE NOT a.is_right AND NOT b.is_right) AS both_wrong
  FROM d a JOIN d b ON a.request_id = b.request_id AND a.run_id < b.run_id GROUP BY 1, 2)
SELECT *, CASE WHEN only_a_right + only_b_right > 0
               THEN power(only_a_right - only_b_right, 2) / (only_a_right + only_b_right) END AS chi_square
FROM pairs
"""
