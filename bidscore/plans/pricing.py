"""Jobs that turn click scores into money: true click probabilities, and which requests to bid on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscore import storage
from bidscore.operators import metrics as M
from bidscore.operators import models as MD
from bidscore.operators.cumulative import running_totals
from bidscore.operators.dedup import dedup_requests
from bidscore.operators.isotonic import isotonic_fit
from bidscore.plans.scoring import ensure_forest
from bidscore.sources.tables import read_table


def calibrate_run_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The true click probability behind every score of each run, by isotonic regression on the hold-out.

    Class weights raise a model's scores far above the click rate, so they rank
    requests but don't price them. Rows without label or score are left out.
    """
    counts = M.score_counts(M.distinct_scores(read_table(spark, tables_dir, "holdout_scores")))
    return isotonic_fit(counts.select("run_id", "probability", "pos", "cnt")).select(
        "run_id", "probability", F.col("cnt").alias("rows"), F.col("pos").alias("clicks"), "calibrated")


def plan_bids(scored: DataFrame, budget: float | None = None) -> DataFrame:
    """Bid on the most likely clicks first, until their floors use up the budget.

    ``scored`` has one row per request: request_id, floor, probability. Ties go
    to the lower floor, then the lower id. ``budget`` defaults to a tenth of all
    floors. Every request comes back, with what it and those before it cost.
    """
    ordered = scored.select("*", F.lit(0).alias("all"), F.struct(
        (-F.col("probability")).alias("unlikely"), "floor", "request_id").alias("turn"))
    spent = running_totals(storage.materialize(ordered), "all", "turn", ["floor"])
    limit = F.col("total_floor") / 10 if budget is None else F.lit(float(budget))
    return spent.select("request_id", "floor", "probability", F.col("cum_floor").alias("spend"),
                        (F.col("cum_floor") <= limit).alias("bid"))


def plan_bids_within_budget(spark: SparkSession, tables_dir: str, budget: float | None = None) -> DataFrame:
    """Which of the new requests to bid on, by the saved forest. Missing floors count as the mean floor."""
    model = ensure_forest(spark, tables_dir)
    requests = dedup_requests(read_table(spark, tables_dir, "unlabeled_requests"))
    scored = storage.materialize(MD.score(model, requests, keep=["bidfloor"]))
    mean = scored.agg(F.avg("bidfloor")).first()[0]
    return plan_bids(scored.select(
        "request_id", F.coalesce("bidfloor", F.lit(mean)).alias("floor"), "probability"), budget)
