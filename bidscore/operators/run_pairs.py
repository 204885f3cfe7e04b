"""Compare model runs pairwise on the requests that both scored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_pairs(scored: DataFrame) -> DataFrame:
    """For every two runs with a request in common, how often both, one or neither is right, and McNemar's statistic.

    Each request is first reduced to the set of runs that scored it, right or
    wrong, and equal sets are counted. Only these counts are spread over pairs,
    so rows of the log never are. Repeated rows change nothing; rows without
    label are left out.
    """
    outcome = F.struct("run_id", (F.col("prediction") == F.col("label")).alias("right"))
    by_request = scored.where("label is not null").groupBy("request_id").agg(
        F.sort_array(F.collect_set(outcome)).alias("outcomes"))
    sets = by_request.where(F.size("outcomes") > 1).groupBy("outcomes").agg(F.count("*").alias("n"))
    pairs = sets.select("n", F.explode("outcomes").alias("a"), "outcomes").select(
        "n", "a", F.explode("outcomes").alias("b")).where("a.run_id < b.run_id")

    def requests(a_right: bool, b_right: bool):
        return F.sum(F.when((F.col("a.right") == a_right) & (F.col("b.right") == b_right), F.col("n")).otherwise(0))

    counted = pairs.groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b")).agg(
        F.sum("n").alias("shared"),
        requests(True, True).alias("both_right"),
        requests(True, False).alias("only_a_right"),
        requests(False, True).alias("only_b_right"),
        requests(False, False).alias("both_wrong"),
    )
    apart = (F.col("only_a_right") - F.col("only_b_right")).cast("double")
    return counted.withColumn("chi_square", F.try_divide(apart * apart, F.col("only_a_right") + F.col("only_b_right")))
