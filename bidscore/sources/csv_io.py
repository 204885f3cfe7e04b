"""CSV folders with a header that read back without loss.

Writing keeps leading and trailing spaces, doubles embedded quotes (RFC 4180),
writes a null string as an empty field and an empty string as ``""``, and
renders arrays as bracketed text (``[300,250]``) and other complex values as
JSON, since CSV cannot hold them. Output is written in parallel, one file per
partition, unless a single file is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from bidscore.functions import encoders as enc

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}
# An empty string is written quoted ("") and a null as an empty field. The
# reader maps quoted empty fields to a marker first (the CSV reader would
# otherwise fold them into null) and turns the marker back into "".
EMPTY_MARKER = "\u0000\u0001empty\u0001\u0000"
WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": EMPTY_MARKER, "multiLine": "true", "mode": "FAILFAST"}


def csv_safe(df: DataFrame) -> DataFrame:
    """Replace complex columns by text: arrays as [a,b], maps and structs as JSON."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, ArrayType) and not isinstance(f.dataType.elementType, (ArrayType, MapType, StructType)):
            cols.append(F.expr(enc.array_to_text_sql(f.name)).alias(f.name))
        elif isinstance(f.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(enc.ident(f.name))).alias(f.name))
        else:
            cols.append(F.col(enc.ident(f.name)))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with a CSV folder; one file only when ``single_file``."""
    out = csv_safe(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a folder written by ``write_csv`` with declared column types."""
    raw = spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
    return raw.select(*[
        F.when(F.col(enc.ident(f.name)) == EMPTY_MARKER, F.lit("")).otherwise(F.col(enc.ident(f.name))).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(enc.ident(f.name))
        for f in raw.schema.fields
    ])
