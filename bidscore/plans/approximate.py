"""Approximate summaries with stated error bounds, each a single aggregation
whose per-group state is a fixed-size sketch.

* distinct publishers and media per exchange: HyperLogLog++ at 1 % relative
  standard deviation (the 5 % bound is five standard deviations);
* bid floor quantiles: Greenwald-Khanna summaries at 1/10000 rank accuracy;
* heavy publishers: per-publisher counts combined map-side, then a filter at
  one percent of the rows; the counts are exact, well inside the stated error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscore.functions import encoders as enc
from bidscore.plans import sql_text as S
from bidscore.sources.tables import read_table

QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_ids(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct publishers and media per exchange code."""
    df = read_table(spark, tables_dir, "bid_requests")
    return df.groupBy(enc.exchange_code("exchange").alias("exchange")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("publisher", rsd).alias("publishers_est"),
        F.approx_count_distinct("media", rsd).alias("media_est"),
    )


# The exact counts the estimates approximate (a test compares within the bound).
APPROX_DISTINCT_IDS_EXACT_SQL = f"""
SELECT exchange, count(*) AS rows, count(DISTINCT publisher) AS publishers, count(DISTINCT media) AS media
FROM (SELECT {S.exchange_code()} AS exchange, publisher, media FROM bid_requests) GROUP BY exchange
"""


def approx_bidfloor_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile bid floor per placement code."""
    df = read_table(spark, tables_dir, "bid_requests")
    g = df.groupBy(enc.app_or_site_code("appOrSite").alias("app_or_site")).agg(
        F.count("bidfloor").alias("floor_rows"),
        F.percentile_approx("bidfloor", QUANTILES, accuracy).alias("values"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.coalesce("values", F.array(*[F.lit(None).cast("double")] * 3)).alias("value"))
    return g.select("app_or_site", "floor_rows", F.inline(pairs)).select(
        "app_or_site", F.col("q").cast("double").alias("q"), "floor_rows", F.col("value").cast("double").alias("value")
    )


def approx_heavy_publishers(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Publishers sending at least ``share`` of the non-null-publisher rows."""
    df = read_table(spark, tables_dir, "bid_requests").where(F.col("publisher").isNotNull())
    counts = df.groupBy("publisher").agg(F.count(F.lit(1)).alias("est_rows"))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_rows") >= F.lit(share) * total)


APPROX_HEAVY_PUBLISHERS_SQL = """
SELECT publisher, count(*) AS est_rows FROM bid_requests WHERE publisher IS NOT NULL GROUP BY publisher
HAVING count(*) >= 0.01 * (SELECT count(*) FROM bid_requests WHERE publisher IS NOT NULL)
"""
