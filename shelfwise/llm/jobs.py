"""Corpus jobs over the tables of a folder, one function of (spark, tables_dir) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (byte_pairs, contamination, credentials, language, licenses, main_text, quality, rules, sequences,
                           similar, toxicity)
from shelfwise.llm.texts import fold, read


def _held_out(parts: int, remainder: int):
    return F.coalesce(fold("doc_id", parts) == remainder, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents outside fold 0 of 5."""
    docs = read(spark, tables_dir, "documents")
    model = language.train(docs.where(fold("doc_id", 5) != 0))
    return language.identify(docs.select("doc_id", _held_out(5, 0).alias("held_out"), "text"), model)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside fold 1 of 3; predicted from 0.7 up."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    model = toxicity.train(docs, labels.where(fold("doc_id", 3) != 1))
    scored = toxicity.score(docs.select("doc_id", _held_out(3, 1).alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside fold 0 of 5; predicted from 0.3 up."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    model = quality.train(docs, labels.where(fold("doc_id", 5) != 0))
    scored = quality.score(docs.select("doc_id", _held_out(5, 0).alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and rule verdict of every document; the base rules hold in every policy."""
    rows = rules.ledger(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~rules.passes("minimal-1")).alias("base_failed"), rules.passes("prose-1").alias("kept"), "failed")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and passages of every document."""
    return licenses.summarise(read(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = credentials.find(docs, credentials.train(docs))

    def joined(kinds: str):
        return F.array_join(F.expr(f"transform(filter(secrets, s -> {kinds}), s -> concat_ws(':', s.kind, s.start, s.end))"), ",")

    counts = [F.size(F.expr(f"filter(secrets, s -> s.kind = '{k}')")).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(joined("s.kind <> 'format'"), 256).alias("base_sha256"),
                        joined("true").alias("spans"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract(read(spark, tables_dir, "pages").select("page_id", "url", "html"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document and benchmark item found in it, with the number of edits."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.find(docs, read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.inline("matches"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 1,024 tokens."""
    return sequences.pack(read(spark, tables_dir, "documents").select("doc_id", "text"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar.groups(read(spark, tables_dir, "documents").select("doc_id", "text"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the text decoded from them."""
    ranks = byte_pairs.ranks_file()
    ids = byte_pairs.encode(read(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    return byte_pairs.decode(ids, ranks).select(
        "doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
