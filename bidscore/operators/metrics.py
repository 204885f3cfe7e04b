"""Hold-out quality metrics of scored runs.

Input rows are (run, label, prediction, probability). Click (label 1,
prediction 1.0) is the positive class. Every metric is computed from per-run
aggregates, so no run's rows are ever gathered in one place; undefined ratios
(0/0) are null, never NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscore import storage
from bidscore.operators.cumulative import running_totals

COUNT_COLUMNS = ["tp", "fp", "fn", "tn"]
METRIC_COLUMNS = ["accuracy", "precision", "recall", "f1", "precision_nonclick", "recall_nonclick",
                  "f1_nonclick", "auc_hard"]


def distinct_scores(scores: DataFrame, key: Sequence[str] = ("run_id", "request_id")) -> DataFrame:
    """Exact repeated rows count once. Rows equal on the key are copies, so the
    shuffle is on the key alone."""
    return scores.dropDuplicates(list(key))


def _div(num: str, den: str) -> Column:
    return F.expr(f"try_divide({num}, {den})").cast("double")


def confusion_counts(scored: DataFrame, group: str = "run_id", label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """n, tp, fp, fn, tn per group over its rows with a label; all 0 if it has none."""
    y = F.col(label).cast("int")
    p = F.col(prediction)
    return scored.groupBy(group).agg(
        F.count(label).alias("n"),
        F.count_if((y == 1) & (p == 1.0)).alias("tp"),
        F.count_if((y == 0) & (p == 1.0)).alias("fp"),
        F.count_if((y == 1) & (p == 0.0)).alias("fn"),
        F.count_if((y == 0) & (p == 0.0)).alias("tn"),
    )


def with_count_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 of both classes, and the hard-label AUC."""
    return (
        counts.withColumn("accuracy", _div("tp + tn", "n"))
        .withColumn("precision", _div("tp", "tp + fp"))
        .withColumn("recall", _div("tp", "tp + fn"))
        .withColumn("f1", _div("2 * precision * recall", "precision + recall"))
        .withColumn("precision_nonclick", _div("tn", "tn + fn"))
        .withColumn("recall_nonclick", _div("tn", "tn + fp"))
        .withColumn("f1_nonclick", _div("2 * precision_nonclick * recall_nonclick",
                                        "precision_nonclick + recall_nonclick"))
        .withColumn("auc_hard", (F.col("recall") + F.col("recall_nonclick")) / 2)
    )


def score_counts(scored: DataFrame, group: str = "run_id", label: str = "label",
                 probability: str = "probability") -> DataFrame:
    """Clicks (pos), non-clicks (neg) and rows per (group, distinct probability).

    Ties collapse here, and map-side combining keeps a heavily tied run small.
    """
    rows = scored.where(F.col(label).isNotNull() & F.col(probability).isNotNull())
    y = F.col(label).cast("int")
    return rows.groupBy(group, probability).agg(
        F.count_if(y == 1).alias("pos"),
        F.count_if(y == 0).alias("neg"),
        F.count(F.lit(1)).alias("cnt"),
    )


def outcome_counts(scored: DataFrame, group: str = "run_id") -> DataFrame:
    """Rows per (group, label, prediction, probability), unlabelled ones included,
    materialised once: every metric of ``evaluate`` derives from this table,
    so the scored rows are scanned and shuffled a single time."""
    return storage.materialize(
        scored.groupBy(group, F.col("label").cast("int").alias("label"), "prediction", "probability").agg(
            F.count(F.lit(1)).alias("cnt")
        )
    )


def _counts_from_outcomes(outcomes: DataFrame, group: str) -> DataFrame:
    y, p, c = F.col("label"), F.col("prediction"), F.col("cnt")
    return outcomes.groupBy(group).agg(
        F.sum(F.when(y.isNotNull(), c).otherwise(0)).alias("n"),
        F.sum(F.when((y == 1) & (p == 1.0), c).otherwise(0)).alias("tp"),
        F.sum(F.when((y == 0) & (p == 1.0), c).otherwise(0)).alias("fp"),
        F.sum(F.when((y == 1) & (p == 0.0), c).otherwise(0)).alias("fn"),
        F.sum(F.when((y == 0) & (p == 0.0), c).otherwise(0)).alias("tn"),
    )


def _score_counts_from_outcomes(outcomes: DataFrame, group: str) -> DataFrame:
    y, c = F.col("label"), F.col("cnt")
    return outcomes.where("label is not null and probability is not null").groupBy(group, "probability").agg(
        F.sum(F.when(y == 1, c).otherwise(0)).alias("pos"),
        F.sum(F.when(y == 0, c).otherwise(0)).alias("neg"),
        F.sum(c).alias("cnt"),
    )


def _auc_from_u2() -> Column:
    """u2 / (2 P N), null without pairs. The pair count is formed in floating
    point, since P x N outgrows 64-bit integers on large hold-outs."""
    pairs = F.col("P").cast("double") * F.col("N").cast("double")
    return F.when(pairs > 0, (F.col("u2").cast("double") / 2) / pairs)


def auc_from_counts(counts: DataFrame, group: str = "run_id", probability: str = "probability",
                    partitions: int | None = None) -> DataFrame:
    """Exact ROC area per group: P(click scores higher) + half P(tie), over all
    (click, non-click) pairs. Returns group, pairs and auc (null without pairs);
    pairs is null if it exceeds a 64-bit integer."""
    cum = running_totals(counts, group, probability, ["neg"], partitions=partitions)
    # Twice the Mann-Whitney statistic, kept in exact decimal arithmetic.
    twice = F.col("pos").cast("decimal(38,0)") * (2 * (F.col("cum_neg") - F.col("neg")) + F.col("neg"))
    per = cum.groupBy(group).agg(
        F.sum(twice).alias("u2"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    return per.select(group, F.try_multiply("P", "N").alias("pairs"), _auc_from_u2().alias("auc"))


def roc_auc(scored: DataFrame, group: str = "run_id", partitions: int | None = None) -> DataFrame:
    counts = storage.materialize(score_counts(scored, group))
    return auc_from_counts(counts, group, partitions=partitions)


def evaluate(scored: DataFrame, group: str = "run_id", partitions: int | None = None) -> DataFrame:
    """All hold-out metrics per group: counts, ratios, hard-label and score AUC."""
    outcomes = outcome_counts(scored, group)
    counts = with_count_metrics(_counts_from_outcomes(outcomes, group))
    scores = storage.materialize(_score_counts_from_outcomes(outcomes, group))
    auc = auc_from_counts(scores, group, partitions=partitions).select(group, "auc")
    return counts.join(auc, group, "left").select(
        group, "n", *COUNT_COLUMNS, *METRIC_COLUMNS, "auc"
    )


def evaluate_at(scored: DataFrame, thresholds: Sequence[float], group: str = "run_id",
                partitions: int | None = None) -> DataFrame:
    """``evaluate`` for several thresholds at once: a row is a predicted click at each
    threshold below its probability. The score AUC is computed once per group."""
    scores = storage.materialize(score_counts(scored, group))
    auc = auc_from_counts(scores, group, partitions=partitions).select(group, "auc")
    at_each = scores.withColumn("threshold", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])))
    click = F.col("probability") > F.col("threshold")
    counts = at_each.groupBy(group, "threshold").agg(
        F.sum("cnt").alias("n"),
        *[F.sum(F.when(called, F.col(side)).otherwise(0)).alias(name)
          for name, called, side in [("tp", click, "pos"), ("fp", click, "neg"), ("fn", ~click, "pos"),
                                     ("tn", ~click, "neg")]],
    )
    return with_count_metrics(counts).join(auc, group, "left")


def approx_auc(scored: DataFrame, group: str = "run_id", halvings: int = 8) -> DataFrame:
    """ROC area per group from 2 ** halvings bins with about equally many rows of the group.

    The bin borders are quantiles of the group's own probabilities, and each
    border is a bin of its own, so a frequent value never shares one. Only pairs
    whose probabilities fall in the same bin but differ are misjudged (as ties);
    that moves the area by 1 / 2 ** halvings at most, besides the quantiles' error.
    """
    rows = storage.materialize(scored.where(F.col("label").isNotNull() & F.col("probability").isNotNull()).select(
        group, "label", "probability"))
    shares = [k / 2 ** halvings for k in range(1, 2 ** halvings)]
    borders = rows.groupBy(F.col(group).alias("_group")).agg(
        F.percentile_approx("probability", shares, 10_000).alias("_borders"))
    # A binary search for the number of borders below the probability.
    steps = F.array(*(F.lit(2 ** k) for k in reversed(range(halvings))))
    below = F.aggregate(steps, F.lit(0), lambda found, step: found + F.when(
        F.get("_borders", found + step - 1) < F.col("probability"), step).otherwise(0))
    placed = rows.join(borders, F.col(group).eqNullSafe(F.col("_group"))).withColumn("_below", below)
    on_border = F.coalesce(F.get("_borders", F.col("_below")) == F.col("probability"), F.lit(False))
    binned = placed.withColumn("_bin", 2 * F.col("_below") + on_border.cast("int"))
    counts = score_counts(binned, group, probability="_bin")
    w = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("cum_neg", F.sum("neg").over(w))
    twice = F.col("pos").cast("decimal(38,0)") * (2 * (F.col("cum_neg") - F.col("neg")) + F.col("neg"))
    per = cum.groupBy(group).agg(F.sum(twice).alias("u2"), F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return per.select(group, _auc_from_u2().alias("auc_est"))


def positive_cutoff(probability: str = "probability", steps: int = 100) -> Column:
    """Largest k in 0..steps with k/steps < probability, or -1: the row counts as
    a predicted click at every threshold k/steps with k <= this value."""
    p = F.col(probability)
    c0 = F.floor(p * F.lit(float(steps))).cast("int")
    k = F.when(((c0 + 1).cast("double") / F.lit(float(steps)) < p) & (c0 + 1 <= steps), c0 + 1).when(
        c0.cast("double") / F.lit(float(steps)) < p, c0
    ).otherwise(c0 - 1)
    return F.greatest(F.least(k, F.lit(steps)), F.lit(-1))


def threshold_sweep(scored: DataFrame, group: str = "run_id", steps: int = 100) -> DataFrame:
    """Confusion counts, precision and recall at thresholds k/steps, k = 0..steps.

    Rows reduce to counts per (group, cutoff), at most steps + 2 per group;
    the grid of thresholds and the suffix sums are built on that small table.
    """
    rows = scored.where(F.col("label").isNotNull() & F.col("probability").isNotNull())
    y = F.col("label").cast("int")
    per_cut = rows.groupBy(group, positive_cutoff("probability", steps).alias("cut")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    )
    totals = per_cut.groupBy(group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    grid = totals.select(group, "P", "N", F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("k"))
    at_k = grid.join(
        per_cut.withColumnRenamed("cut", "k"), [group, "k"], "left"
    ).fillna(0, subset=["pos", "neg"])
    suffix = Window.partitionBy(group).orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    swept = at_k.select(
        group, "k", "P", "N",
        F.sum("pos").over(suffix).alias("tp"),
        F.sum("neg").over(suffix).alias("fp"),
    )
    return swept.select(
        group,
        (F.col("k").cast("double") / F.lit(float(steps))).alias("threshold"),
        "tp",
        "fp",
        (F.col("P") - F.col("tp")).alias("fn"),
        (F.col("N") - F.col("fp")).alias("tn"),
        _div("tp", "tp + fp").alias("precision"),
        _div("tp", "P").alias("recall"),
    )


def curve_points(scored: DataFrame, group: str = "run_id", partitions: int | None = None) -> DataFrame:
    """ROC and precision-recall points at every distinct probability value."""
    counts = storage.materialize(score_counts(scored, group))
    cum = running_totals(counts, group, "probability", ["pos", "neg"], descending=True, partitions=partitions)
    return cum.select(
        group,
        F.col("probability").alias("threshold"),
        (F.col("cum_pos") + F.col("cum_neg")).alias("at_or_above"),
        _div("cum_pos", "total_pos").alias("tpr"),
        _div("cum_neg", "total_neg").alias("fpr"),
        _div("cum_pos", "cum_pos + cum_neg").alias("precision"),
    )


def lift_by_decile(scored: DataFrame, group: str = "run_id", partitions: int | None = None) -> DataFrame:
    """Rows, clicks, click share and lift per score decile (1 = highest scores).

    A row's rank is 1 + the rows with strictly higher probability, so ties
    share a rank and a decile.
    """
    counts = storage.materialize(score_counts(scored, group))
    cum = running_totals(counts, group, "probability", ["cnt", "pos"], descending=True, partitions=partitions)
    named = cum.withColumnsRenamed({"total_pos": "P", "total_cnt": "n"})
    ranked = named.withColumn("rank", F.col("cum_cnt") - F.col("cnt") + 1).withColumn(
        "decile", F.expr("(10 * rank + n - 1) div n").cast("int")
    )
    g = ranked.groupBy(group, "decile").agg(
        F.sum("cnt").alias("rows"), F.sum("pos").alias("clicks"), F.first("P").alias("P"), F.first("n").alias("n")
    )
    return g.select(
        group,
        "decile",
        "rows",
        "clicks",
        _div("clicks", "rows").alias("click_share"),
        F.expr("try_divide(try_divide(clicks, rows), try_divide(P, n))").cast("double").alias("lift"),
    )


def calibration(scored: DataFrame, group: str = "run_id", bins: int = 10) -> DataFrame:
    """Mean probability against observed click share in equal-width bins."""
    rows = scored.where(F.col("label").isNotNull() & F.col("probability").isNotNull())
    b = F.least(F.floor(F.col("probability") * F.lit(float(bins))), F.lit(bins - 1)).cast("int")
    return rows.groupBy(group, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("label").cast("double")).alias("click_share"),
    )


def log_loss(scored: DataFrame, group: str = "run_id", eps: float = 1e-15) -> DataFrame:
    """Mean logistic loss of the click probabilities, clipped to [eps, 1 - eps]."""
    rows = scored.where(F.col("label").isNotNull() & F.col("probability").isNotNull())
    q = F.least(F.greatest(F.col("probability"), F.lit(eps)), F.lit(1 - eps))
    y = F.col("label").cast("double")
    loss = -(y * F.log(q) + (1 - y) * F.log(1 - q))
    return rows.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), F.avg(loss).alias("log_loss"))
