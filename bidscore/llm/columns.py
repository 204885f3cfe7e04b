"""Keep a table's own columns apart from the ones an operator works with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def packed(df: DataFrame, without: tuple[str, ...] = ()) -> Column:
    """The columns of ``df`` as one struct, so that no name can clash with a working column."""
    names = [c for c in df.columns if c not in without]
    return F.struct(*[F.col(quoted(c)) for c in names]) if names else F.struct(F.lit(None).cast("int").alias("none"))


def unpacked(columns: list[str], struct: str, **results: Column) -> list[Column]:
    """The packed columns followed by the results; a result replaces a column of its name."""
    return [F.col(f"{struct}.{quoted(c)}").alias(c) for c in columns if c not in results] + [
        value.alias(name) for name, value in results.items()
    ]
