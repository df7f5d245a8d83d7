"""From raw documents to packed training sequences, stage by stage.

Every stage gets all documents that the one before it kept, and is written
before the next one starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import contamination, credentials, rules, sequences, similar
from shelfwise.llm.texts import read, written


def keep_prose(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule."""
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    return rules.ledger(whole).where(rules.passes("prose-1")).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return similar.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    return contamination.find(whole, read(spark, tables_dir, "benchmark")).where("size(matches) = 0").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret by a mark and count the characters anew."""
    clean = credentials.redact(docs, credentials.train(docs))
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens."""
    return sequences.pack(docs.select("doc_id", "text"))


STAGES = [
    ("quality_rules", keep_prose),
    ("near_duplicates", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``tables_dir``; returns the packed pieces."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
