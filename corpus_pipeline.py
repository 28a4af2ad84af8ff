"""Prepare a corpus for training: five stages from raw documents to a mix of their sources.

Each stage takes what the one before it kept, as a written table, and applies one
operator of ``ledgerlink.llm``. All return the columns of the input, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink import session
from ledgerlink.llm import decontamination, line_dedup, mixing, simhash, toxicity
from ledgerlink.llm.jobs import CATEGORIES, table


def _measured(docs: DataFrame) -> DataFrame:
    """Texts have changed, so their lengths are taken anew."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def _packed(docs: DataFrame) -> DataFrame:
    """Documents with all columns but the text put away, so that none clashes with those that operators add."""
    return docs.select("doc_id", "text", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))


def _unpacked(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``found`` with the columns of ``docs`` and the text as it is now."""
    return found.select(*[F.col(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier chain doesn't find toxic."""
    chain = toxicity.train(docs, table(spark, tables_dir, "labels"), CATEGORIES)
    return _unpacked(toxicity.predict(_packed(docs), chain, CATEGORIES).filter("predicted.toxic <= 0.5"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of lines seen before; one that held nothing else goes."""
    found = line_dedup.dedup_lines(_packed(docs)).filter("n_removed = 0 or trim(text) <> ''")
    return _measured(_unpacked(found, docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    return simhash.keep_one(docs, shingle=3, bits=2)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items; one that held nothing else goes."""
    return _measured(decontamination.remove_leaks(docs, table(spark, tables_dir, "benchmark"), drop_emptied=True))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them, one row per copy."""
    return _unpacked(mixing.emit_copies(mixing.mix_sources(_packed(docs))), docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; every stage's result is written to the shared checkpoint folder."""
    docs, folder = table(spark, tables_dir, "documents"), session.run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
