"""From raw documents to token ids, in five stages.

Each stage is a function of the session, the documents its predecessor kept and
the folder of tables. Its result is written as Parquet and read again as the
next stage's documents, so a failed run resumes at a stage and no plan grows
from stage to stage. All stages but the last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscore.llm.bpe_codec import encode_and_decode, publish_lexicon
from bidscore.llm.byte_pairs import BytePairs
from bidscore.llm.columns import packed, unpacked
from bidscore.llm.exact_copies import mark_exact_copies
from bidscore.llm.severity import TOXIC_FROM, severity, severity_model
from bidscore.llm.similar_sets import similar_components
from bidscore.llm.source_mixing import mix_sources
from bidscore.sources.tables import read_table
from bidscore.storage import Stages, materialize, release_shuffle_files


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose expected severity stays below the toxic grade."""
    model = severity_model(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(severity(F.col("text"), model) < TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return mark_exact_copies(docs).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each component of near copies, the one with the smallest id.

    The ids that go are written before the documents are read for the result.
    Spark then knows how few they are and can send them to every task, in place
    of shuffling all texts to meet them.
    """
    release_shuffle_files(spark)
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    gone = materialize(similar_components(docs).groupBy(F.col("doc_id").alias("goes")).agg(
        F.bool_or(first).alias("stays")).where("not stays").select("goes"), "near_copies")
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["goes"]), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One epoch with large sources flattened, in shuffled order."""
    return mix_sources(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids (little-endian 32-bit integers) and the text they decode to, in place of the raw text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    lexicon = publish_lexicon(docs, BytePairs(path))
    coded = docs.select(packed(docs, without=("text",)).alias("row"), encode_and_decode(F.col("text"), path, lexicon).alias("code"))
    return coded.select(*unpacked(
        [c for c in docs.columns if c != "text"], "row", n_tokens=(F.octet_length("code.ids") / 4).cast("long"),
        ids=F.col("code.ids"), decoded=F.col("code.decoded")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table taken through all stages."""
    stages = Stages(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    before = None
    for name, stage in STAGES:
        docs = stages.write(name.replace(" ", "-"), stage(spark, docs, tables_dir))
        if before:
            stages.drop(before)
        before = name.replace(" ", "-")
    return docs
