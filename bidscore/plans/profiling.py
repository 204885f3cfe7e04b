"""Value profiles and data-quality counts of the request tables, and SQL over
the cleaned table.

Both profiles turn columns into (column, value) rows with a generator inside
the scan stage and aggregate them in two levels, so every level combines
map-side and no column's values are ever gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscore import schema
from bidscore.functions import encoders as enc
from bidscore.operators import clean as C
from bidscore.plans import sql_text as S
from bidscore.sources.json_lines import field_inventory
from bidscore.sources.tables import read_table, results_dir

PROFILED = ["exchange", "publisher", "media", "appOrSite", "bidfloor", "timestamp", "type", "size", "os",
            "interests", "label"]


def _pairs(items: list[tuple[str, Column]]) -> Column:
    return F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"), v.alias("value")) for n, v in items]))


def profile_request_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct cleaned value of eleven request columns, as text."""
    requests = read_table(spark, tables_dir, "bid_requests")
    cleaned = C.clean_requests(requests, C.fit_means(requests), carry=["publisher"])
    texts = []
    for c in PROFILED:
        if c == "interests":
            v = F.concat(F.lit("["), F.array_join("interests", ","), F.lit("]"))
        else:
            v = F.col(enc.ident(c)).cast("string")
        texts.append((c, v))
    return cleaned.select(_pairs(texts)).distinct()


PROFILE_REQUEST_VALUES_SQL = (
    "WITH c AS (" + S.cleaned_requests_cte() + ") "
    + " UNION ".join(
        f"SELECT '{c}' AS column_name, "
        + ("'[' || array_to_string(interests, ',') || ']'" if c == "interests" else f'CAST("{c}" AS VARCHAR)')
        + " AS value FROM c"
        for c in PROFILED
    )
)

QUALITY_COLUMNS = ["appOrSite", "bidfloor", "timestamp", "os", "size", "type", "interests", "media", "exchange",
                   "publisher"]


def _unknown(c: str) -> Column:
    codes = C.code_columns_sql()
    if c in ("appOrSite", "os", "size", "media", "exchange"):
        return F.expr(codes[c]) == 0
    if c == "type":
        return F.expr(codes["type"]) == schema.TYPE_UNKNOWN_CODE
    if c == "interests":
        return F.size(F.expr(enc.interest_categories_sql("_tokens"))) == 0
    return F.col(enc.ident(c)).isNull()


def _quality(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    with_tokens = df.withColumn("_tokens", F.expr(enc.interest_tokens_sql("interests")))
    items = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(enc.ident(c)).cast("string").alias("value"),
            _unknown(c).alias("unknown"),
        )
        for c in columns
    ])
    long = with_tokens.select(F.inline(items))
    per_value = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.first("unknown").alias("unknown")
    )
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("unknown"), F.col("n")).otherwise(0)).alias("unknown"),
        F.count("value").alias("distinct_values"),
    ).select(F.lit(table).alias("table_name"), "column_name", "rows", "nulls", "unknown", "distinct_values")


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls, values falling to the unknown code, and distinct values per
    raw column of both request tables."""
    train = _quality(read_table(spark, tables_dir, "bid_requests"), "bid_requests", QUALITY_COLUMNS + ["label"])
    score = _quality(read_table(spark, tables_dir, "unlabeled_requests"), "unlabeled_requests", QUALITY_COLUMNS)
    return train.unionByName(score)


def _quality_sql(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        q = f'"{c}"'
        unknown = {
            "appOrSite": f"{S.app_or_site_code(q)} = 0",
            "os": f"{S.os_code(q)} = 0",
            "size": f"{S.orientation_code(q)} = 0",
            "media": f"{S.media_code(q)} = 0",
            "exchange": f"{S.exchange_code(q)} = 0",
            "type": f"{S.type_code(q)} = 5",
            "interests": " AND ".join(
                f"NOT list_contains({S.interest_tokens(q)}, '{i}')" for i in schema.INTEREST_CATEGORIES
            ),
        }.get(c, f"{q} IS NULL")
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {q} IS NULL) AS nulls, count(*) FILTER (WHERE {unknown}) AS unknown, "
            f"count(DISTINCT {q}) AS distinct_values FROM {table}"
        )
    return " UNION ALL ".join(parts)


DATA_QUALITY_REPORT_SQL = (
    _quality_sql("bid_requests", QUALITY_COLUMNS + ["label"]) + " UNION ALL "
    + _quality_sql("unlabeled_requests", QUALITY_COLUMNS)
)

VIEW_NAME = "requests_clean"


def register_cleaned_view(spark: SparkSession, tables_dir: str, name: str = VIEW_NAME) -> DataFrame:
    """Register the cleaned request table as a temporary view; return its schema
    as a table (column name, data type)."""
    C.clean_requests(read_table(spark, tables_dir, "bid_requests")).createOrReplaceTempView(name)
    return spark.sql(f"DESCRIBE TABLE {name}")


def view_schema_dir(spark: SparkSession, tables_dir: str) -> str:
    return results_dir(spark, tables_dir, "bid_requests", f"schemas/{VIEW_NAME}")


def sql_on_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and click rate per OS code, asked in SQL of the cleaned view.

    The view's schema is kept as a table, in the folder that ``view_schema_dir`` names.
    """
    register_cleaned_view(spark, tables_dir).coalesce(1).write.mode("overwrite").parquet(
        view_schema_dir(spark, tables_dir))
    return spark.sql(
        f"""
        SELECT os, count(*) AS rows, count_if(label = 1) AS clicks, count_if(label IS NULL) AS null_labels,
               CAST(try_divide(count_if(label = 1), count(*) - count_if(label IS NULL)) AS DOUBLE) AS click_rate
        FROM {VIEW_NAME} GROUP BY os
        """
    )


SQL_ON_CLEANED_SQL = f"""
SELECT os, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS clicks,
       count(*) FILTER (WHERE label IS NULL) AS null_labels,
       CASE WHEN count(*) - count(*) FILTER (WHERE label IS NULL) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE label = 1)) / CAST(count(*) - count(*) FILTER (WHERE label IS NULL) AS DOUBLE)
       END AS click_rate
FROM (SELECT {S.os_code()} AS os, {S.label_code()} AS label FROM bid_requests) GROUP BY os
"""


def json_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields that the landed files hold, with the kinds of their values, per folder."""
    return field_inventory(read_table(spark, tables_dir, "request_log_lines"))


JSON_FIELD_INVENTORY_SQL = """
WITH o AS (SELECT line_id, file_name, line FROM request_log_lines
           WHERE json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT'),
     f AS (SELECT line_id, file_name, line, unnest(json_keys(line)) AS field FROM o),
     v AS (SELECT line_id, file_name, field, json_extract(line, '$."' || field || '"') AS value FROM f)
SELECT regexp_extract(file_name, '^(.*)/', 1) AS folder, field,
       CASE json_type(value) WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'DOUBLE' THEN 'decimal' ELSE 'integer' END AS kind,
       count(DISTINCT line_id) AS lines
FROM v GROUP BY 1, 2, 3
"""
