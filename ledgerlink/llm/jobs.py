"""The corpus operators applied to whole tables of one folder; each job takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm import (
    decontamination,
    frames,
    line_dedup,
    mixing,
    sentence_dedup,
    simhash,
    substring_dedup,
    token_counts,
    toxicity,
    vector_search,
)

#: A document with more tokens than this doesn't fit the model's context.
CONTEXT_TOKENS = 512

#: Labels in the order in which they are predicted.
CATEGORIES = ("quality", "toxic")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds the context length."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer, CONTEXT_TOKENS)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    found = decontamination.find_leaks(table(spark, tables_dir, "documents").select("doc_id", "text"),
                                       table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "leaks.n_words", "leaks.n_hit", F.size("leaks.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"),
                        (F.col("leaks.n_hit") > 0).alias("contaminated"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without passages of lines that an earlier document, or an earlier place, holds."""
    return line_dedup.dedup_lines(table(spark, tables_dir, "documents"))


def documents_without_repeated_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without passages of sentences that an earlier document, or an earlier place, holds."""
    return sentence_dedup.dedup_sentences(table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    sizes = frames.materialize(table(spark, tables_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    mixed = mixing.mix_sources(sizes, size_col="size")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near duplicates of every document."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle=3, bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches by inner product of every fiftieth embedding among all others."""
    return vector_search.top_k(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5, units=256)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality, and toxic; ``toxic`` marks those to reject."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    chain = toxicity.train(docs, table(spark, tables_dir, "labels"), CATEGORIES)
    return toxicity.predict(docs, chain, CATEGORIES).select(
        "doc_id", F.col("predicted.quality").alias("quality_probability"),
        F.col("predicted.toxic").alias("toxic_probability"), (F.col("predicted.toxic") > 0.5).alias("toxic"))


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier document holds."""
    cut = substring_dedup.dedup_substrings(table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
