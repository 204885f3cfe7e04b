"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscore.storage import Stages


def connected_components(links: DataFrame, stages: Stages, name: str) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Each round gives a node the smallest name among its neighbours, and then the
    name which that node has itself, so names travel twice as far every round.
    Minima are aggregated before the shuffle, so a node may have any number of
    links. Every round is written, and the round before it removed.
    """
    both = stages.write(f"{name}-links", links.select("a", "b").union(links.select("b", "a")).distinct())
    names = stages.write(f"{name}-0", both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("component"), F.lit(True).alias("changed")))
    step = 0
    while not names.where("changed").isEmpty():
        step += 1
        near = both.join(names.select(F.col("node").alias("b"), "component"), "b").groupBy(
            F.col("a").alias("node")).agg(F.min("component").alias("near"))
        hooked = names.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        jump = names.select(F.col("node").alias("next"), F.col("component").alias("further"))
        moved = hooked.join(jump, "next").select(
            "node", F.least("next", "further").alias("component"),
            (F.least("next", "further") < F.col("component")).alias("changed"))
        names = stages.write(f"{name}-{step}", moved)
        stages.drop(f"{name}-{step - 1}")
    stages.drop(f"{name}-links")
    return names.select("node", "component")


def join_components(known: DataFrame, links: DataFrame, stages: Stages, name: str) -> DataFrame:
    """Components (node, component) after links (a, b) are added to a graph whose components are known for every node.

    Only links between different components are followed, and each component
    counts as one node, so what was joined before is not gone through again.
    """
    of_a = known.select(F.col("node").alias("a"), F.col("component").alias("from"))
    of_b = known.select(F.col("node").alias("b"), F.col("component").alias("to"))
    between = links.join(of_a, "a").join(of_b, "b").where("from <> to").select(F.col("from").alias("a"), F.col("to").alias("b"))
    joined = connected_components(between, stages, name).select(F.col("node").alias("component"), F.col("component").alias("joined"))
    return stages.write(f"{name}-joined", known.join(joined, "component", "left").select(
        "node", F.coalesce("joined", "component").alias("component")))
