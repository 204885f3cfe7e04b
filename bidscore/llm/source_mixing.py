"""Repeat or drop documents so that sources reach target shares of the corpus.

Each source gets a repetition rate: its target share over its present share.
A document is repeated k times, where k is drawn from the Poisson distribution
with that rate as its mean. The draw inverts the distribution at a number
hashed from a seed and the document's id, so it is the same on every run. The
copies are then shuffled over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscore.llm.columns import packed, quoted, unpacked
from bidscore.storage import Stages


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) from the hash of ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def flattened_weights(sources: DataFrame, exponent: float) -> DataFrame:
    """Target weights as the present size to a power: 1 leaves the mix as it is, 0 makes sources equal."""
    return sources.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def repetition_rates(sources: DataFrame, weights: DataFrame, epochs: float) -> DataFrame:
    """(source, rate) so that sources take their shares of ``epochs`` times the corpus.

    A source without a weight, or with a null or negative one, gets rate 0.
    """
    joined = sources.join(weights.withColumnRenamed("source", "_source"),
                          F.col("source").eqNullSafe(F.col("_source")), "left")
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    all_size, all_weight = joined.agg(F.sum("size"), F.sum(weight)).first()
    rate = weight * (epochs * all_size / all_weight if all_weight else 0.0) / F.col("size")
    return joined.select("source", rate.alias("rate"))


def cumulative_poisson(rates: DataFrame) -> DataFrame:
    """(source, cdf): cdf[k] is the chance of at most k repeats, up to where it reaches 1 in double precision."""
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 30).cast("int")
    terms = rates.select("source", "rate", F.explode(F.sequence(F.lit(0), last)).alias("k"))
    upto = Window.partitionBy("source").orderBy("k")
    log_factorial = F.sum(F.log(F.greatest("k", F.lit(1)))).over(upto)
    log_power = F.when(F.col("k") == 0, 0.0).otherwise(F.col("k") * F.log("rate"))
    chance = terms.withColumn("p", F.coalesce(F.exp(log_power - F.col("rate") - log_factorial), F.lit(0.0)))
    steps = chance.select("source", F.struct("k", F.sum("p").over(upto).alias("c")).alias("step"))
    return steps.groupBy("source").agg(F.expr("transform(array_sort(collect_list(step)), s -> s.c)").alias("cdf"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, exponent: float = 0.5, epochs: float = 1.0,
                seed: int = 17, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """The mixed corpus: every column of ``docs`` and ``copy`` (1, 2, ... within a document), in shuffled order.

    Sizes are UTF-8 bytes plus 1 for each document. ``weights`` has (source,
    weight); without it, ``flattened_weights`` with ``exponent`` are used.
    Null is a source like any other. Rows with equal ids get the same number of
    copies. ``copy`` replaces an input column of that name. An empty table gives
    an empty result.
    """
    stages = Stages(docs.sparkSession, "mixing")
    size = F.coalesce(F.octet_length(F.col(quoted(text_column))), F.lit(0)) + 1
    sources = stages.write("sources", docs.groupBy(F.col(quoted(source_column)).alias("source")).agg(
        F.sum(size).alias("size")))
    rates = repetition_rates(sources, flattened_weights(sources, exponent) if weights is None else weights, epochs)
    # Written first: the size of its files tells the planner whether the table may be broadcast.
    chances = stages.write("chances", cumulative_poisson(rates))
    stages.drop("sources")
    row_id = F.col(quoted(id_column))
    rows = docs.select(packed(docs).alias("row"), row_id.alias("id"), F.col(quoted(source_column)).alias("of"))
    drawn = rows.join(chances, F.col("of").eqNullSafe(F.col("source"))).withColumn(
        "u", uniform(F.lit(seed), F.col("id")))
    copies = F.expr("size(filter(cdf, c -> c <= u))")
    repeated = drawn.withColumn("n", copies).where("n > 0").select(
        "row", "id", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), "id", "copy")
    shuffled = repeated.withColumn("order", order).repartition("order").sortWithinPartitions("order")
    return shuffled.select(*unpacked(docs.columns, "row", copy=F.col("copy")))
