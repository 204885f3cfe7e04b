"""The corpus jobs over a folder of tables: each reads its table whole and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscore.llm.balanced_shards import balanced_shards
from bidscore.llm.bpe_codec import encode_and_decode, publish_lexicon
from bidscore.llm.byte_pairs import BytePairs
from bidscore.llm.exact_copies import mark_exact_copies
from bidscore.llm.language_divergence import References, judge_by_language
from bidscore.llm.language_model import score_texts
from bidscore.llm.licences import scan_licences
from bidscore.llm.packing import pack_documents
from bidscore.llm.periodic_runs import find_runs
from bidscore.llm.phrases import collocations
from bidscore.llm.severity import TOXIC_FROM, severity, severity_model
from bidscore.llm.similar_sets import similar_components
from bidscore.llm.source_mixing import mix_sources
from bidscore.llm.token_counts import token_count
from bidscore.sources.tables import read_table


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands for each group of equal texts, with the text's SHA-256."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    marked = mark_exact_copies(docs.withColumn("text_sha256", digest), with_text=False)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes; equal texts share a shard."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    placed = balanced_shards(docs.withColumn("text_crc32", F.crc32(text)), 8, with_text=False)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One epoch of the documents with large sources flattened, in shuffled order."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level vocabulary, and which exceed a 1,024-token context."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), vocabulary_path("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    vocabulary = vocabulary_path("word_bpe_49k.json")
    lexicon = publish_lexicon(docs, BytePairs(vocabulary))
    coded = docs.select("doc_id", encode_and_decode(F.col("text"), vocabulary, lexicon).alias("code"))
    return coded.select(
        "doc_id",
        (F.octet_length("code.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("code.ids", 256).alias("ids_sha256"),
        F.sha2("code.decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and a verdict for every document: long enough, not repetitive, and close to a language of the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    judged = judge_by_language(docs, References.learned(docs.select("lang", "text")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("near_a_language")).alias("kept"),
        "nearest_language", "char_distance", "word_distance",
    )


def toxicity_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected severity grade (0 to 3) of every document, from a model of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = severity_model(docs, read_table(spark, tables_dir, "labels"))
    graded = docs.select("doc_id", severity(F.col("text"), model).alias("severity"))
    return graded.withColumn("toxic", F.col("severity") >= TOXIC_FROM)


def licences_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence sentences in every document and the licences they show."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", scan_licences(F.col("text")).alias("found")).select("doc_id", "found.*")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near copies that every document belongs to."""
    return similar_components(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document under a bigram model that learns from six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    checksum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return score_texts(docs, checksum % 7 == 2)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4,096 tokens; id 2 ends a document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = pack_documents(docs, vocabulary_path("word_bpe_49k.json"), end_id=2)
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of two and three words of every language."""
    return collocations(read_table(spark, tables_dir, "documents").select("lang", "text"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """For each document (doc_id, text) how many runs of repeated words it has, the run with the most periods, and
    digests of all runs and of the text with each run cut to one period."""
    found = docs.select("doc_id", find_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # Runs come by start and period, so of equally repetitive ones the first stays. Fractions are compared exactly.
    most = F.expr("""
        aggregate(runs, CAST(NULL AS STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>), (best, run) ->
            CASE WHEN best IS NULL OR run.length * best.period > best.length * run.period THEN run ELSE best END)""")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.*",
        F.expr("(1000 * most.length) div most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
