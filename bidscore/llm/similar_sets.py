"""Link documents whose sets of word 5-grams have a Jaccard similarity of at least 0.8, exactly.

Candidates come from prefixes. All possible elements stand in one order, and each
document publishes the first of its elements, one more than a fifth. Sets that
similar have at least four fifths of either in common, so the first element that
they share is among those that both publish.

Any order gives every link. The rarer the first elements are, the fewer unlike
documents share one, so elements are ordered by how often they occur. They are
counted in a fixed number of slots, which tells common passages from the rest in
a corpus of any size.

Signatures that several documents share are then searched for links. First every
document is compared with the one it shares most signatures with, twice, which is
enough to join most copies. After that, all pairs that share a signature and are
not yet joined are compared, each document's nearest first. A parity sketch rules out most unlike pairs without a miss,
and the full sets decide about the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscore.llm.columns import quoted
from bidscore.llm.components import connected_components, join_components
from bidscore.llm.word_hashes import run_hashes, word_hashes
from bidscore.storage import Stages

WORDS = 5
#: Texts whose signatures are packed together.
BLOCK_TEXTS = 1_000
#: Slots of the filter that keeps unwanted texts out of a shuffle.
FILTER_SLOTS = 1 << 20
#: 64-bit numbers in the parity sketch of a small set.
SKETCH_LONGS = 16
#: Signatures that one task sorts at a time.
BUCKET_SIGNATURES = 1_000_000
#: Slots in which elements are counted, and the parts that their counts travel in.
COUNT_SLOTS = 1 << 20
COUNT_PARTS = 16
#: Buckets over which the signatures of one group of documents are spread.
SPREAD = 4


def shingle_set(text: str) -> np.ndarray:
    """The distinct word 5-grams of a text as sorted hashes; a shorter text is one run, a text without words none."""
    words = word_hashes(text)
    if not len(words):
        return words
    runs = np.sort(run_hashes(words, min(WORDS, len(words))))
    return runs[np.r_[True, runs[1:] != runs[:-1]]]


def set_number(elements: np.ndarray) -> int:
    """A number for the whole set. Equal sets share it."""
    return int(np.array([xxhash.xxh3_64_intdigest(elements.tobytes())], "uint64").view("int64")[0])


def count_slot(elements: np.ndarray) -> np.ndarray:
    return (elements & np.uint64(COUNT_SLOTS - 1)).astype("int64")


def signatures(elements: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The elements that a document publishes: its first in the order of their slots' counts, then of their hashes."""
    return elements[np.argsort(counts[count_slot(elements)], kind="stable")[:len(elements) // 5 + 1]]


def parity_sketch(elements: np.ndarray) -> np.ndarray:
    """One bit for the parity of the elements hashed to it: two sets differ in at least as many elements as bits.

    There are at least as many bits as elements, in powers of two. A sketch of twice the bits can be folded to match.
    """
    size = max(64 * SKETCH_LONGS, 1 << (len(elements) - 1).bit_length())
    bits = np.bincount((elements & np.uint64(size - 1)).astype("int64"), minlength=size) & 1
    return np.packbits(bits.astype("uint8")).view("int64")


#: Every sketch folded to the length of the shortest.
SHORT_SKETCH = f"""transform(sequence(0, {SKETCH_LONGS - 1}), i -> aggregate(
    filter(sketch, (x, at) -> at % {SKETCH_LONGS} = i), 0L, (all, x) -> all ^ x))"""
#: In how many bits the sketches of a and b differ. If one is twice as long as the other, it is folded.
BITS_APART = """
    aggregate(sequence(0, least(size(a.sketch), size(b.sketch)) - 1), 0, (n, i) -> n + bit_count(
        a.sketch[i] ^ coalesce(get(a.sketch, i + least(size(a.sketch), size(b.sketch))), 0L) ^
        b.sketch[i] ^ coalesce(get(b.sketch, i + least(size(a.sketch), size(b.sketch))), 0L)))
"""


def describe(rows: DataFrame) -> DataFrame:
    """Each text's set by number, size and sketch; and from every task, in rows with a ``part``, how often elements occur."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, counted = np.zeros(COUNT_SLOTS, dtype="int64"), set()
        for batch in batches:
            found = []
            for text in batch["text"]:
                elements = shingle_set(text.as_py())
                if not len(elements):
                    found.append((None, 0, None))
                    continue
                node = set_number(elements)
                found.append((node, len(elements), parity_sketch(elements)))
                if node not in counted:
                    counted.add(node)
                    np.add.at(counts, count_slot(elements), 1)
            yield table(batch["at"], *zip(*found)) if found else table(batch["at"], [], [], [])
        if counted:
            nothing = [None] * COUNT_PARTS
            yield table(pa.array(nothing, batch["at"].type), nothing, nothing, nothing, range(COUNT_PARTS),
                        [part.tobytes() for part in np.split(counts, COUNT_PARTS)])

    def table(at: pa.Array, node, size, sketch, part=None, counts=None) -> pa.RecordBatch:
        nothing = [None] * len(at)
        return pa.RecordBatch.from_arrays(
            [at, pa.array(node, "int64"), pa.array(size, "int64"), pa.array(sketch, pa.list_(pa.int64())),
             pa.array(part or nothing, "int32"), pa.array(counts or nothing, "binary")],
            ["at", "node", "size", "sketch", "part", "counts"])

    return rows.mapInArrow(described, f"at {rows.schema['at'].dataType.simpleString()}, node long, size long, "
                                      "sketch array<long>, part int, counts binary")


def element_counts(described: DataFrame) -> np.ndarray:
    """How many texts have an element in each slot, about; a table of fixed size."""

    def total(parts: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.frombuffer(counts, "int64") for counts in parts["counts"])
        return pd.DataFrame({"part": parts["part"].iloc[:1], "counts": [counts.tobytes()]})

    parts = described.where("part is not null").select("part", "counts").groupBy("part").applyInPandas(
        total, "part int, counts binary").collect()
    return np.frombuffer(b"".join(row.counts for row in sorted(parts)), "int64") if parts else np.zeros(COUNT_SLOTS, "int64")


def shared_signatures(texts: DataFrame, counts: np.ndarray, buckets: int) -> DataFrame:
    """(signature, node, first) of all signatures that two or more different sets have; ``first`` is the smallest node.

    Signatures travel as packed blocks, one for each bucket and batch of texts,
    and equal sets within a task are sent once. A bucket has so few signatures
    that 32 bits tell them apart; a rare mix-up only adds a candidate.
    """
    order_by = texts.sparkSession.sparkContext.broadcast(counts)

    def publish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sent: set[int] = set()
        for texts in (batch["text"][i:i + BLOCK_TEXTS] for batch in batches for i in range(0, len(batch), BLOCK_TEXTS)):
            found, nodes = [], []
            for text in texts:
                elements = shingle_set(text)
                if not len(elements) or (node := set_number(elements)) in sent:
                    continue
                sent.add(node)
                found.append(signatures(elements, order_by.value))
                nodes.append(np.full(len(found[-1]), node))
            if not found:
                continue
            keys, nodes = np.concatenate(found), np.concatenate(nodes)
            bucket = (keys >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            keys = keys.astype("uint32")
            cuts = np.searchsorted(bucket[order], np.arange(1, buckets))
            yield pd.DataFrame([
                (b, k.tobytes(), n.tobytes())
                for b, (k, n) in enumerate(zip(np.split(keys[order], cuts), np.split(nodes[order], cuts))) if len(k)
            ], columns=["bucket", "keys", "nodes"])

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(group["keys"]), "uint32")
        nodes = np.frombuffer(b"".join(group["nodes"]), "int64")
        order = np.argsort(keys, kind="stable")
        again = np.zeros(len(keys) + 1, dtype=bool)
        again[1:-1] = keys[order[1:]] == keys[order[:-1]]
        order = order[again[1:] | again[:-1]]
        signature = keys[order].astype("int64") | int(group["bucket"].iloc[0]) << 32
        found = pd.DataFrame({"signature": signature, "node": nodes[order]}).drop_duplicates()
        found["first"] = found.groupby("signature")["node"].transform("min")
        return found[found.duplicated("signature", keep=False)]

    blocks = texts.select("text").mapInPandas(publish, "bucket int, keys binary, nodes binary")
    return blocks.groupBy("bucket").applyInPandas(meet, "signature long, node long, first long")


def unlike_pairs_left_out(rows: pd.DataFrame) -> pd.DataFrame:
    """All pairs of rows that share a signature, not a component, and could be similar by size and sketch."""
    rows = rows.sort_values(["signature", "node"])
    starts = np.flatnonzero(np.r_[True, np.diff(rows["signature"]) != 0, True])
    node, component, size = (rows[c].to_numpy() for c in ("node", "component", "size"))
    sketch = np.stack(rows["sketch"]).view("uint64")
    found, searched = set(), set()
    for first, end in zip(starts, starts[1:]):
        members = node[first:end].tobytes()
        if members in searched:
            continue
        searched.add(members)
        for one in range(first, end - 1):
            others = slice(one + 1, end)
            small = np.minimum(size[one], size[others])
            near = (component[one] != component[others]) & (5 * small >= 4 * np.maximum(size[one], size[others]))
            near &= 9 * np.bitwise_count(sketch[one] ^ sketch[others]).sum(1, dtype="int64") <= size[one] + size[others]
            for other in node[others][near].tolist():
                found.add((min(node[one], other), max(node[one], other)))
    return pd.DataFrame(list(found), columns=["a", "b"], dtype="int64")


def near_in_size(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Those of the pairs (a, b, ...) whose sets are not too different in size to be similar."""
    of = {end: nodes.select(F.col("node").alias(end), F.col("size").alias(f"size_of_{end}")) for end in "ab"}
    return pairs.join(of["b"], "b").join(of["a"], "a").where(
        "5 * least(size_of_a, size_of_b) >= 4 * greatest(size_of_a, size_of_b)").select(*pairs.columns)


def likely(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Those of the pairs (a, b, ...) that sizes and sketches do not rule out, and in how many bits they are ``apart``.

    A similarity of 0.8 means that the sets differ in at most a ninth of the elements that they have in sum.
    """
    ends = nodes.select("node", "size", "sketch")
    both = pairs.withColumnsRenamed({"a": "one", "b": "other"}).join(
        ends.select(F.col("node").alias("other"), F.struct("size", "sketch").alias("b")), "other").join(
        ends.select(F.col("node").alias("one"), F.struct("size", "sketch").alias("a")), "one")
    near = both.where("5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)").withColumn("apart", F.expr(BITS_APART))
    return near.where("9 * apart <= a.size + b.size").drop("a", "b").withColumnsRenamed({"one": "a", "other": "b"})


def best_partners(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each ``b`` the ``a`` with which it shares most signatures, of those that can be similar to it.

    A passage that many documents quote can give more signatures in common with an unlike text than a near copy does.
    """
    counted = pairs.where("a <> b").groupBy("a", "b").agg(F.count("*").alias("n"))
    # Sizes alone rule out most of these pairs, which then need not travel with a sketch.
    return likely(near_in_size(counted, nodes), nodes).groupBy("b").agg(F.max_by("a", F.struct("n", "a")).alias("a")).select("a", "b")


def unsettled(shared: DataFrame, components: DataFrame, stages: Stages, name: str) -> DataFrame:
    """(signature, node, component, low) of the signatures that lie in several components; ``low`` is the first of these."""
    named = shared.select("signature", "node").join(components, "node")
    several = named.groupBy("signature").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("signature", "low")
    return stages.write(f"{name}-unsettled", named.join(several, "signature"))


def similar_pairs(pairs: DataFrame, nodes: DataFrame, rows: DataFrame, stages: Stages, name: str) -> DataFrame:
    """Those of the pairs (a, b) whose full sets reach the similarity."""
    pairs = stages.write(f"{name}-pairs", pairs)
    asked = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    ids = stages.write(f"{name}-ids", nodes.join(asked, "node", "left_semi").select(F.col("at").alias("id")).distinct())

    def to_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [elements for text in batch["text"] if len(elements := shingle_set(text))]
            yield pd.DataFrame({"node": [set_number(e) for e in sets], "elements": [e.view("int64") for e in sets]})

    # At most FILTER_SLOTS numbers go to every worker. They stop most texts that the exact join would then drop.
    slot = lambda column: F.pmod(F.xxhash64(column), F.lit(FILTER_SLOTS))
    slots = ids.select(slot("id").alias("slot")).distinct()
    texts = rows.join(F.broadcast(slots), slot("at") == F.col("slot"), "left_semi").join(
        ids, F.col("at").eqNullSafe(F.col("id")), "left_semi")
    sets = texts.select("text").mapInPandas(to_sets, "node long, elements array<long>").dropDuplicates(["node"])
    first = sets.select(F.col("node").alias("a"), F.col("elements").alias("of_a"))
    second = sets.select(F.col("node").alias("b"), F.col("elements").alias("of_b"))
    both = pairs.join(second, "b").join(first, "a")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    similar = both.where(100 * shared >= 80 * (F.size("of_a") + F.size("of_b") - shared))
    found = stages.write(f"{name}-similar", similar.select("a", "b"))
    stages.drop(f"{name}-pairs", f"{name}-ids")
    return found


def similar_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every input row; ``component_id`` is the smallest id that links lead to.

    Texts without words, nulls included, have 0 shingles and are linked with
    nothing, not even each other. Equal sets are linked. Ids are whole numbers;
    rows with a null id take part but never name a component that has another
    id. A repeated id stands in every component that one of its texts is in.
    """
    spark = docs.sparkSession
    stages = Stages(spark, "similar_sets")
    text = F.coalesce(F.col(quoted(text_column)), F.lit("")).alias("text")
    id_value = F.col(quoted(id_column))

    rows = docs.select(id_value.alias("at"), text)
    read = stages.write("described", describe(rows))
    described = read.where("part is null").select("at", "node", "size", "sketch")
    published = described.agg(F.sum(F.expr("size div 5 + 1"))).first()[0] or 0
    buckets = 1 + published // BUCKET_SIGNATURES
    shared = stages.write("shared", shared_signatures(rows, element_counts(read), buckets))
    nodes = stages.write("nodes", described.join(shared.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        F.min("at").alias("at"), F.first("size").alias("size"), F.first("sketch").alias("sketch")))
    # Two rounds of one comparison for each document join most copies; all other pairs are searched after that.
    firsts = shared.select(F.col("first").alias("a"), F.col("node").alias("b"))
    links = similar_pairs(best_partners(firsts, nodes), nodes, rows, stages, "first")
    joined = connected_components(links, stages, "first")
    components = stages.write("first-joined", nodes.select("node").join(joined, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")))
    named = unsettled(shared, components, stages, "first")
    stages.drop("shared")
    ends = named.groupBy("signature").agg(F.max_by("node", "component").alias("a"), F.max("component").alias("high"))
    others = named.join(ends, "signature").where("component < high").select("a", F.col("node").alias("b"))
    links = similar_pairs(best_partners(others, nodes), nodes, rows, stages, "second")
    components = join_components(components, links, stages, "second")
    # Components only grow, so a signature that lay in one of them still does.
    named = unsettled(named, components, stages, "second")
    stages.drop("first-unsettled", "first-joined")
    # Signatures of the same documents meet in a few buckets, so a pair is found a few times at most.
    rest = named.join(nodes.select("node", "size", F.expr(SHORT_SKETCH).alias("sketch")), "node").withColumn(
        "bucket", F.pmod(F.xxhash64("low", F.col("signature") % SPREAD), F.lit(buckets)))
    pairs = stages.write("rest", likely(
        rest.groupBy("bucket").applyInPandas(unlike_pairs_left_out, "a long, b long").distinct(), nodes))
    # The nearest first: the links of a group of copies are far more than it takes to join it.
    nearest = pairs.groupBy("b").agg(F.min_by("a", F.struct("apart", "a")).alias("a")).select("a", "b")
    components = join_components(components, similar_pairs(nearest, nodes, rows, stages, "nearest"), stages, "nearest")
    of = {end: components.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")) for end in "ab"}
    pairs = pairs.join(of["a"], "a").join(of["b"], "b").where("of_a <> of_b").select("a", "b")
    components = join_components(components, similar_pairs(pairs, nodes, rows, stages, "last"), stages, "last")
    stages.drop("rest", "second-unsettled", "second-joined", "nearest-joined", "nodes")

    placed = described.join(components, "node", "left").select(
        "at", "size", F.coalesce("component", "node").alias("component"))
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("at").alias("component_id"))
    return placed.join(smallest, "component", "left").select(
        F.col("at").alias(id_column), F.col("size").alias("n_shingles"),
        F.when(F.col("component").isNull(), F.col("at")).otherwise(F.col("component_id")).alias("component_id"))
