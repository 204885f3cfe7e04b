"""Click-rate and traffic reports over the raw request log.

All reports are hash aggregations with map-side partial aggregation, so a hot
key (one publisher holds a large share of the log) is collapsed inside each
map task before the shuffle, and the shuffle carries one row per key per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidscore import schema
from bidscore.functions import encoders as enc
from bidscore.operators import clean as C
from bidscore.plans import sql_text as S
from bidscore.sources.tables import read_table


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bid_requests")


def click_counts() -> list[Column]:
    """requests, labelled and clicks of a group."""
    return [
        F.count(F.lit(1)).alias("requests"),
        F.count("label").alias("labelled"),
        F.count_if(F.col("label")).alias("clicks"),
    ]


def rate(num: str = "clicks", den: str = "labelled") -> Column:
    return F.expr(f"try_divide({num}, {den})").cast("double")


def click_rate_by_os_orientation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rate per operating-system code and orientation code."""
    df = _requests(spark, tables_dir)
    g = df.groupBy(enc.os_code("os").alias("os"), enc.orientation_code("size").alias("size")).agg(*click_counts())
    return g.select("os", "size", "requests", "labelled", "clicks", rate().alias("click_rate"))


CLICK_RATE_BY_OS_ORIENTATION_SQL = f"""
SELECT os, size, count(*) AS requests, count(label) AS labelled, count(*) FILTER (WHERE label) AS clicks,
       CASE WHEN count(label) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE label)) / CAST(count(label) AS DOUBLE) END AS click_rate
FROM (SELECT {S.os_code()} AS os, {S.orientation_code()} AS size, label FROM bid_requests)
GROUP BY os, size
"""


def click_rate_by_exchange_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, clicks, click rate and mean floor per exchange and media code."""
    df = _requests(spark, tables_dir)
    g = df.groupBy(enc.exchange_code("exchange").alias("exchange"), enc.media_code("media").alias("media")).agg(
        *click_counts(), F.avg("bidfloor").alias("mean_bidfloor")
    )
    return g.select("exchange", "media", "requests", "labelled", "clicks", rate().alias("click_rate"), "mean_bidfloor")


CLICK_RATE_BY_EXCHANGE_MEDIA_SQL = f"""
SELECT exchange, media, count(*) AS requests, count(label) AS labelled, count(*) FILTER (WHERE label) AS clicks,
       CASE WHEN count(label) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE label)) / CAST(count(label) AS DOUBLE) END AS click_rate,
       avg(bidfloor) AS mean_bidfloor
FROM (SELECT {S.exchange_code()} AS exchange, {S.media_code()} AS media, label, bidfloor FROM bid_requests)
GROUP BY exchange, media
"""


def publisher_click_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw publisher: requests, clicks, click rate, mean floor and distinct media.

    Two aggregation levels instead of a distinct aggregate: first per
    (publisher, media), then per publisher. Both levels combine map-side, so
    the heavy publisher never lands in one task as raw rows.
    """
    df = _requests(spark, tables_dir)
    per_media = df.groupBy("publisher", "media").agg(
        *click_counts(),
        F.sum("bidfloor").alias("floor_sum"),
        F.count("bidfloor").alias("floor_rows"),
    )
    g = per_media.groupBy("publisher").agg(
        F.sum("requests").alias("requests"),
        F.sum("labelled").alias("labelled"),
        F.sum("clicks").alias("clicks"),
        F.sum("floor_sum").alias("floor_sum"),
        F.sum("floor_rows").alias("floor_rows"),
        F.count("media").alias("distinct_media"),
    )
    return g.select(
        "publisher",
        "requests",
        "labelled",
        "clicks",
        rate().alias("click_rate"),
        F.expr("try_divide(floor_sum, floor_rows)").cast("double").alias("mean_bidfloor"),
        "distinct_media",
    )


PUBLISHER_CLICK_REPORT_SQL = """
SELECT publisher, count(*) AS requests, count(label) AS labelled, count(*) FILTER (WHERE label) AS clicks,
       CASE WHEN count(label) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE label)) / CAST(count(label) AS DOUBLE) END AS click_rate,
       avg(bidfloor) AS mean_bidfloor, count(DISTINCT media) AS distinct_media
FROM bid_requests GROUP BY publisher
"""


def top_publishers_by_clicks(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k publishers with the most clicks; ties by requests, then publisher text."""
    df = _requests(spark, tables_dir).where(F.col("publisher").isNotNull())
    g = df.groupBy("publisher").agg(
        F.count_if(F.col("label")).alias("clicks"), F.count(F.lit(1)).alias("requests")
    )
    order = [F.col("clicks").desc(), F.col("requests").desc(), F.col("publisher").asc()]
    top = g.orderBy(*order).limit(k)
    # The window runs over at most k rows left by the top-k.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "publisher", "clicks", "requests")


TOP_PUBLISHERS_BY_CLICKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, requests DESC, publisher ASC) AS INTEGER) AS rank,
       publisher, clicks, requests
FROM (SELECT publisher, count(*) FILTER (WHERE label) AS clicks, count(*) AS requests
      FROM bid_requests WHERE publisher IS NOT NULL GROUP BY publisher)
ORDER BY clicks DESC, requests DESC, publisher ASC LIMIT 20
"""


def _categories(df: DataFrame) -> DataFrame:
    tokens = df.select("label", "interests").select(
        "label", F.expr(enc.interest_tokens_sql("interests")).alias("tokens")
    )
    return tokens.select("label", F.expr(enc.interest_categories_sql("tokens")).alias("cats"))


def interest_click_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, labelled, clicks and click rate for each of the 26 categories."""
    cats = _categories(_requests(spark, tables_dir))
    per_cat = (
        cats.select("label", F.explode("cats").alias("category"))
        .groupBy("category")
        .agg(*click_counts())
    )
    all_cats = spark.range(1, len(schema.INTEREST_CATEGORIES) + 1).select(F.col("id").cast("int").alias("category"))
    joined = all_cats.join(F.broadcast(per_cat), "category", "left")
    return joined.select(
        "category",
        F.coalesce("requests", F.lit(0)).alias("requests"),
        F.coalesce("labelled", F.lit(0)).alias("labelled"),
        F.coalesce("clicks", F.lit(0)).alias("clicks"),
        rate().alias("click_rate"),
    )


INTEREST_CLICK_RATE_SQL = f"""
WITH t AS (SELECT label, {S.interest_tokens()} AS tokens FROM bid_requests),
     c AS (SELECT CAST(range AS INTEGER) AS category FROM range(1, 27))
SELECT c.category,
       count(t.tokens) AS requests, count(t.label) AS labelled, count(*) FILTER (WHERE t.label) AS clicks,
       CASE WHEN count(t.label) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE t.label)) / CAST(count(t.label) AS DOUBLE) END AS click_rate
FROM c LEFT JOIN t ON list_contains(t.tokens, CAST(c.category AS VARCHAR))
GROUP BY c.category
"""


def hourly_click_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, labelled and clicks per UTC hour of event time (null times left out)."""
    df = _requests(spark, tables_dir).where(F.col("timestamp").isNotNull())
    hour = F.timestamp_seconds(F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(3600)))
    g = df.groupBy(hour.alias("hour")).agg(*click_counts())
    return g.select("hour", "requests", "labelled", "clicks", rate().alias("click_rate"))


HOURLY_CLICK_RATE_SQL = """
SELECT make_timestamp(CAST(("timestamp" - (("timestamp" % 3600) + 3600) % 3600) AS BIGINT) * 1000000) AS hour,
       count(*) AS requests, count(label) AS labelled, count(*) FILTER (WHERE label) AS clicks,
       CASE WHEN count(label) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE label)) / CAST(count(label) AS DOUBLE) END AS click_rate
FROM bid_requests WHERE "timestamp" IS NOT NULL GROUP BY 1
"""


def bidfloor_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw bid floor statistics per label and placement code (no imputation)."""
    df = _requests(spark, tables_dir)
    return df.groupBy("label", enc.app_or_site_code("appOrSite").alias("app_or_site")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("bidfloor").alias("floor_rows"),
        F.avg("bidfloor").alias("mean_bidfloor"),
        F.min("bidfloor").alias("min_bidfloor"),
        F.max("bidfloor").alias("max_bidfloor"),
    )


BIDFLOOR_BY_OUTCOME_SQL = f"""
SELECT label, {S.app_or_site_code()} AS app_or_site, count(*) AS rows, count(bidfloor) AS floor_rows,
       avg(bidfloor) AS mean_bidfloor, min(bidfloor) AS min_bidfloor, max(bidfloor) AS max_bidfloor
FROM bid_requests GROUP BY 1, 2
"""


def type_label_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (type code, label), exposing the leak of type CLICK into the label."""
    df = _requests(spark, tables_dir)
    return df.groupBy(enc.type_code("type").alias("type"), "label").agg(F.count(F.lit(1)).alias("rows"))


TYPE_LABEL_CROSSTAB_SQL = f"SELECT {S.type_code()} AS type, label, count(*) AS rows FROM bid_requests GROUP BY 1, 2"

DRIFT_FEATURES = ["appOrSite", "os", "size", "type", "media", "exchange"]


def feature_drift_train_vs_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each category code in the training log against the scoring batch.

    Each table is first aggregated by its six codes together (a few thousand
    combinations at most), and only that small result is unpivoted.
    """
    codes = C.code_columns_sql()

    def coded(name: str, is_train: int) -> DataFrame:
        df = read_table(spark, tables_dir, name)
        return df.groupBy(*[F.expr(codes[f]).alias(f) for f in DRIFT_FEATURES]).agg(
            F.count(F.lit(1)).alias("n")
        ).withColumn("is_train", F.lit(is_train))

    both = coded("bid_requests", 1).unionByName(coded("unlabeled_requests", 0))
    long = both.unpivot(["is_train", "n"], DRIFT_FEATURES, "feature", "code")
    g = long.groupBy("feature", "code").agg(
        F.sum(F.when(F.col("is_train") == 1, F.col("n")).otherwise(0)).alias("train_rows"),
        F.sum(F.when(F.col("is_train") == 0, F.col("n")).otherwise(0)).alias("score_rows"),
    )
    # Every row of a table has exactly one code per feature, so the per-feature
    # sums are the table sizes; each window spans the few codes of one feature.
    out = g.select(
        "feature",
        F.col("code").cast("int").alias("code"),
        "train_rows",
        "score_rows",
        F.expr("try_divide(train_rows, sum(train_rows) OVER (PARTITION BY feature))").cast("double").alias("train_share"),
        F.expr("try_divide(score_rows, sum(score_rows) OVER (PARTITION BY feature))").cast("double").alias("score_share"),
    )
    return out.withColumn("share_diff", F.col("score_share") - F.col("train_share"))


def _drift_sql() -> str:
    parts = []
    for f in DRIFT_FEATURES:
        col = f'"{f}"'
        code = {
            "appOrSite": S.app_or_site_code(col),
            "os": S.os_code(col),
            "size": S.orientation_code(col),
            "type": S.type_code(col),
            "media": S.media_code(col),
            "exchange": S.exchange_code(col),
        }[f]
        parts.append(f"SELECT '{f}' AS feature, {code} AS code, 1 AS tr FROM bid_requests")
        parts.append(f"SELECT '{f}' AS feature, {code} AS code, 0 AS tr FROM unlabeled_requests")
    body = " UNION ALL ".join(parts)
    return f"""
WITH u AS ({body}),
     g AS (SELECT feature, code, count(*) FILTER (WHERE tr = 1) AS train_rows,
                  count(*) FILTER (WHERE tr = 0) AS score_rows FROM u GROUP BY 1, 2)
SELECT feature, code, train_rows, score_rows,
       train_rows / CAST((SELECT count(*) FROM bid_requests) AS DOUBLE) AS train_share,
       score_rows / CAST((SELECT count(*) FROM unlabeled_requests) AS DOUBLE) AS score_share,
       score_rows / CAST((SELECT count(*) FROM unlabeled_requests) AS DOUBLE)
         - train_rows / CAST((SELECT count(*) FROM bid_requests) AS DOUBLE) AS share_diff
FROM g
"""


FEATURE_DRIFT_TRAIN_VS_SCORE_SQL = _drift_sql()


def interest_pair_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, labelled and clicks for each pair of categories listed together.

    A row lists at most 26 distinct categories, so it yields at most 325 pairs;
    the pair counts combine map-side into at most 325 keys.
    """
    cats = _categories(_requests(spark, tables_dir))
    pairs = cats.select(
        "label",
        F.explode(
            F.expr(
                "flatten(transform(cats, (a, i) -> transform(slice(cats, i + 2, size(cats)), "
                "b -> named_struct('a', a, 'b', b))))"
            )
        ).alias("p"),
    )
    return pairs.groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("label").alias("labelled"),
        F.count_if(F.col("label")).alias("clicks"),
    )


INTEREST_PAIR_COOCCURRENCE_SQL = f"""
WITH t AS (SELECT label, {S.interest_tokens()} AS tokens FROM bid_requests),
     c AS (SELECT CAST(range AS INTEGER) AS category FROM range(1, 27)),
     p AS (SELECT a.category AS category_a, b.category AS category_b FROM c a JOIN c b ON a.category < b.category)
SELECT p.category_a, p.category_b, count(*) AS requests, count(t.label) AS labelled,
       count(*) FILTER (WHERE t.label) AS clicks
FROM p JOIN t ON list_contains(t.tokens, CAST(p.category_a AS VARCHAR))
              AND list_contains(t.tokens, CAST(p.category_b AS VARCHAR))
GROUP BY 1, 2
"""


def click_rate_by_day_and_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, labelled, clicks and click rate per UTC day of event time and
    exchange code, to watch exchange quality across days (null times left out)."""
    df = _requests(spark, tables_dir).where(F.col("timestamp").isNotNull())
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int"))
    g = df.groupBy(day.alias("day"), enc.exchange_code("exchange").alias("exchange")).agg(*click_counts())
    return g.select("day", "exchange", "requests", "labelled", "clicks", rate().alias("click_rate"))


CLICK_RATE_BY_DAY_AND_EXCHANGE_SQL = f"""
SELECT CAST(make_timestamp(CAST(("timestamp" - (("timestamp" % 86400) + 86400) % 86400) AS BIGINT) * 1000000) AS DATE)
         AS day,
       {S.exchange_code()} AS exchange, count(*) AS requests, count(label) AS labelled,
       count(*) FILTER (WHERE label) AS clicks,
       CASE WHEN count(label) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE label)) / CAST(count(label) AS DOUBLE) END AS click_rate
FROM bid_requests WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""
