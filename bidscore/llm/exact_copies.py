"""Find documents with equal texts by radix partitioning on their bytes.

All documents start in one group. Every round splits each group by the next
digit of its texts, a run of successive bytes, and stops following a document
once it is alone in its group or its text has ended; the documents of an ended
group have equal texts. Bytes are compared with bytes, never through a digest.

Digits widen by a constant factor, so texts of any length need few rounds and
no byte is compared twice. The group statistics are aggregated before they are
shuffled, and the join that hands them back has one small row per group on one
side. A group that holds a third of all documents is therefore spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscore.llm.columns import packed, quoted, unpacked
from bidscore.storage import Stages

FIRST_DIGIT_BYTES = 256
DIGIT_GROWTH = 16
WIDEST_DIGIT_BYTES = 1 << 24


def mark_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      with_text: bool = True) -> DataFrame:
    """Every input row with ``keep_id``, ``group_size`` and ``kept``.

    Of the rows with equal texts the one with the largest id is kept; if that
    row is itself repeated, exactly one of the repeats is. A null text counts
    as empty, a null id as smaller than any other. The three result columns
    replace input columns of the same name. ``with_text=False`` leaves the text
    column out of the result, which saves writing the texts of documents that
    are decided. An empty table gives an empty result.
    """
    stages = Stages(docs.sparkSession, "exact_copies")
    others = [c for c in docs.columns if c != text_column]
    rows = docs.select(
        packed(docs, without=(text_column,)).alias("row"),
        F.col(quoted(id_column)).alias("id"),
        F.col(quoted(text_column)).alias("text"),
        F.lit(0).cast("long").alias("number"),
        F.lit(0).cast("long").alias("parent"),
    )
    decided, start, width, step = [], 0, FIRST_DIGIT_BYTES, 0
    while True:
        body = F.coalesce("text", F.lit("")).cast("binary")
        keyed = rows.withColumns({
            "digit": F.substring(body, start + 1, width),
            "ended": F.length(body) <= start + width,
        })
        key = ["parent", "digit", "ended"]
        groups = stages.write(
            f"groups-{step}",
            keyed.groupBy(*key)
            .agg(F.count("*").alias("size"), F.max(F.struct("id", "number")).alias("last"))
            .where("size > 1")
            .withColumn("child", F.monotonically_increasing_id()),
        )
        # The first round only sets single documents apart: its rows get their
        # numbers as they are written, and those decide between repeated rows.
        shared = F.col("child").isNotNull()
        is_open = shared if step == 0 else shared & ~F.col("ended")
        split = stages.write(
            f"rows-{step}",
            keyed.join(groups, key, "left").select(
                "row", "id",
                F.when(F.lit(with_text) | is_open, F.col("text")).alias("text"),
                (F.monotonically_increasing_id() if step == 0 else F.col("number")).alias("number"),
                F.col("child").alias("parent"),
                F.when(shared, F.col("last.id")).otherwise(F.col("id")).alias("keep_id"),
                F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                (~shared | (F.col("last.number") == F.col("number"))).alias("kept"),
                is_open.alias("open"),
            ),
            partition_by="open",
        )
        stages.drop(f"groups-{step}")
        if step:
            stages.drop_part(f"rows-{step - 1}", "open=true")
        decided.append(split.where("not open"))
        rows = split.where("open").select("row", "id", "text", "number", "parent")
        if rows.isEmpty():
            break
        start, width = start + width, min(width * DIGIT_GROWTH, WIDEST_DIGIT_BYTES)
        step += 1
    result = decided[0]
    for part in decided[1:]:
        result = result.unionByName(part)
    found = {c: F.col(c) for c in ("keep_id", "group_size", "kept")}
    if not with_text:
        return result.select(*unpacked(others, "row", **found))
    whole = result.withColumn("row", F.col("row").withField(quoted(text_column), F.col("text")))
    return whole.select(*unpacked(docs.columns, "row", **found))
