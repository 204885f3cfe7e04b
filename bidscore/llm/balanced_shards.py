"""Split a corpus into shards of nearly equal bytes, keeping equal texts together.

Longest processing time first: groups of equal texts, largest first, each go to
the shard that holds least so far, which a heap names.

The heap works on sizes only. Groups are counted by size class, and a class
with many groups is dealt out in one step, with the outcome that taking its
groups one by one would have. A size keeps its 12 leading bits, so there are at
most 4,096 classes for each power of two, whatever the corpus holds; that
bounds what the driver sees. Everything per group or per document stays in
distributed joins.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscore.llm.columns import packed, quoted, unpacked
from bidscore.llm.numbering import number_within
from bidscore.storage import Stages

SIZE_CLASS = "shiftleft(shiftright(bytes, greatest(length(bin(bytes)) - 12, 0)), greatest(length(bin(bytes)) - 12, 0))"


def deal_groups(classes: list[tuple[int, int, int]], shards: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Which groups of each class go where.

    ``classes`` has (class, groups, bytes of all its groups). The result gives
    each class a list of (end, shard): groups numbered below ``end``, and not
    below the end before it, go to ``shard``.
    """
    heap = [(0.0, shard) for shard in range(shards)]
    dealt = []
    for size_class, groups, total in sorted(classes, reverse=True):
        size, left, ends, done = total / groups, groups, [], 0
        # Raise the emptiest shards together to the level that the class can fill.
        level, room = heap[0][0], float(total)
        ordered = sorted(heap)
        for below, (load, _) in enumerate(ordered[1:], 1):
            step = min((load - level) * below, room)
            level, room = level + step / below, room - step
        level += room / shards
        for load, shard in ordered:
            take = min(left, int(max(0.0, level - load) // size))
            if take:
                heap[heap.index((load, shard))] = (load + take * size, shard)
                left, done = left - take, done + take
                ends.append((done, shard))
        heapq.heapify(heap)
        for _ in range(left):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            done += 1
            ends.append((done, shard))
        dealt.append((size_class, ends))
    return dealt


def balanced_shards(docs: DataFrame, shards: int, text_column: str = "text", with_text: bool = True) -> DataFrame:
    """Every input row with ``size``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus 1, ``slot`` the row's number in its
    shard, from 0 without gaps. A null text counts as empty. A group larger
    than a shard's fair share still stays whole, so shards are then as even as
    that allows. The result columns replace input columns of the same name.
    ``with_text=False`` leaves the text column out, so that no text is moved. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    stages = Stages(spark, "shards")
    left_out = () if with_text else (text_column,)
    text = F.coalesce(F.col(quoted(text_column)), F.lit(""))
    rows = docs.select(
        packed(docs, without=left_out).alias("row"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.unhex(F.sha2(text, 256)).alias("same"),
    )
    groups = rows.groupBy("same").agg(F.sum("size").alias("bytes")).withColumn("class", F.expr(SIZE_CLASS))
    ranked = number_within(groups, "class", "rank", stages)
    classes = (
        ranked.groupBy("class").agg(F.count("*").alias("groups"), F.sum("bytes").alias("bytes")).toPandas()
    )
    dealt = spark.createDataFrame(
        deal_groups(list(classes.itertuples(index=False, name=None)), shards),
        "class long, ends array<struct<end: long, shard: int>>",
    )
    placed = ranked.join(F.broadcast(dealt), "class").select(
        "same", F.expr("filter(ends, e -> rank < e.end)[0].shard").alias("shard"))
    numbered = number_within(rows.join(placed, "same").drop("same"), "shard", "slot", stages)
    returned = [c for c in docs.columns if c not in left_out]
    return numbered.select(*unpacked(returned, "row", **{c: F.col(c) for c in ("size", "shard", "slot")}))
