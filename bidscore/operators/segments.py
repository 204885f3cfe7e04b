"""Hold-out quality within segments of requests, such as one operating system or one exchange.

A request may be stored several times with different values, and then belongs to
the segments of all of them. Its codes are gathered per request before the join,
as one bit for each code, so repeated request rows can neither multiply hold-out
rows nor enlarge what is kept of a request.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscore.functions.encoders import ident, literal
from bidscore.operators.metrics import with_count_metrics

LARGEST_CODE = 62


def quality_by_segment(scores: DataFrame, coded: DataFrame, features: Sequence[str]) -> DataFrame:
    """Confusion counts, precision and recall per run and (feature, code).

    ``scores`` has one row per (run_id, request_id) with label and prediction; rows
    without label are left out. ``coded`` has request_id and each feature as a code
    from 0 to ``LARGEST_CODE``; any other code but null fails the job.
    """
    def bit(feature: str):
        code = F.col(ident(feature))
        valid = code.between(0, LARGEST_CODE)
        wrong = F.raise_error(F.concat(F.lit(f"{feature} has a code beyond {LARGEST_CODE}: "), code.cast("string")))
        return F.when(valid, F.expr(f"shiftleft(1L, CAST({ident(feature)} AS INT))")).when(code.isNotNull(), wrong)

    masks = [f"codes_{i}" for i in range(len(features))]
    requests = coded.groupBy("request_id").agg(*[F.bit_or(bit(f)).alias(m) for f, m in zip(features, masks)])
    outcome = [F.col("label").cast("int").alias("label"), "prediction"]
    # Few combinations of codes occur, so the rows collapse before they are dealt out to their segments.
    combined = scores.where("label is not null").join(requests, "request_id").groupBy(
        "run_id", *outcome, *masks).agg(F.count("*").alias("rows"))
    every = f"sequence(0, {LARGEST_CODE})"
    segments = F.flatten(F.array(*[
        F.expr(f"transform(filter({every}, code -> getbit(coalesce({mask}, 0L), code) = 1), "
               f"code -> named_struct('feature', {literal(feature)}, 'code', code))")
        for feature, mask in zip(features, masks)]))
    each = combined.withColumn("segment", F.explode(segments))
    rows, label, prediction = F.col("rows"), F.col("label"), F.col("prediction")
    counts = each.groupBy("run_id", "segment.feature", "segment.code").agg(F.sum(rows).alias("n"), *[
        F.sum(F.when((label == y) & (prediction == p), rows).otherwise(0)).alias(name)
        for name, y, p in [("tp", 1, 1.0), ("fp", 0, 1.0), ("fn", 1, 0.0), ("tn", 0, 0.0)]])
    return with_count_metrics(counts).select(
        "run_id", "feature", "code", "n", "tp", "fp", "fn", "tn", "precision", "recall")
