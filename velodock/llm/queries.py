"""The training-data operators applied to whole tables of a folder.

Each function takes ``(spark, source_dir)`` and reads ``<table>.parquet`` below the folder.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velodock.llm.bpe import encode_documents, token_lengths
from velodock.llm.decontamination import benchmark_matches
from velodock.llm.embedding_dedup import embedding_groups
from velodock.llm.filter_audit import audit_orders, failure_cells
from velodock.llm.html_text import extract_main_text
from velodock.llm.length_histogram import length_histogram
from velodock.llm.line_templates import drop_recurring_lines
from velodock.llm.pseudonyms import pseudonymise
from velodock.llm.quality import fit_quality_model
from velodock.llm.repeated_bytes import remove_repeats
from velodock.llm.simhash import simhash_groups
from velodock.llm.term_divergence import term_divergence

GOOD_FROM = 0.3  # documents below this score are rejected
HELD_OUT_SHARE = 5
PSEUDONYM_KEY = "spark.velodock.pseudonymKey"  # the setting that holds the secret


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def held_out() -> F.Column:
    """Whether a document's label is kept for evaluation, never for learning."""
    return F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_SHARE == 0


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for quality, to keep the good ones for training."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, source_dir, "labels").where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), model.score("text").alias("score")) \
        .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents that say nearly the same, so that one of each group can be kept."""
    groups = simhash_groups(read_table(spark, source_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fp")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def documents_without_recurring_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take notices, menus and other lines that many documents share out of their texts."""
    return drop_recurring_lines(read_table(spark, source_dir, "documents"))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document and read it back, as digests that prove a lossless round trip."""
    encoded = encode_documents(read_table(spark, source_dir, "documents"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def pseudonymous_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace personal data in every document by pseudonyms of the same format.

    The secret key is the setting ``spark.velodock.pseudonymKey``.  Without it each call draws a
    new one, so values stay linked within its result but not with those of other calls.
    """
    key = spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex(32)
    return pseudonymise(read_table(spark, source_dir, "documents"), key)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(read_table(spark, source_dir, "pages")) \
        .withColumn("n_chars", F.length("text").cast("bigint"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, which would spoil an evaluation."""
    return benchmark_matches(read_table(spark, source_dir, "documents"),
                             read_table(spark, source_dir, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group embeddings of one label that point in nearly the same direction."""
    return embedding_groups(read_table(spark, source_dir, "embeddings"))


def token_budget(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many tokens and documents remain at every context limit."""
    return length_histogram(token_lengths(read_table(spark, source_dir, "documents")))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the passages that occurred earlier."""
    left = remove_repeats(read_table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("text")).alias("n_removed"),
                       F.size("spans").cast("bigint").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each quality filter removes in every order of the filters, per language."""
    return audit_orders(failure_cells(read_table(spark, source_dir, "documents"),
                                      read_table(spark, source_dir, "labels")))


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the sources of each language differ in the terms they use."""
    return term_divergence(read_table(spark, source_dir, "documents"))
