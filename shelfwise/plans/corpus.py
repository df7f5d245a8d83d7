"""Catalog and corpus plans: parse the catalog, attach book texts, write the documents table.

Each public function takes a session and the folder holding the input
tables and returns a lazy DataFrame (jobs that must write say so).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import add_stripped
from shelfwise.session import fresh_dir
from shelfwise.sources import catalog as cat
from shelfwise.sources.files import attach_texts
from shelfwise.sources.tables import read_table

DOCUMENT_COLUMNS = ["shelf", "pos", "book_id", "title", "url", "id_matches_url", "text", "error", "n_bytes"]


def catalog_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest-layout catalog lines as one row per book entry.

    Columns: shelf, pos, book_id, title, url, shelf_bytes, id_matches_url.
    ``id_matches_url`` flags entries whose URL belongs to another book (the
    shipped manifest paired ids and URLs by position after dropping
    unresolved ids).
    """
    return cat.catalog_entries(read_table(spark, tables_dir, "catalog_lines"))


def catalog_ids_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids-layout catalog lines as one row per listed id: shelf, pos, book_id."""
    return cat.catalog_ids(read_table(spark, tables_dir, "catalog_lines"))


def catalog_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog lines of either layout that do not parse, with the reason."""
    lines = read_table(spark, tables_dir, "catalog_lines")
    return cat.manifest_quarantine(lines).unionByName(cat.ids_quarantine(lines))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog entry with its stripped text (lazy; see ``corpus_load_job`` to write it).

    Columns: shelf, pos, book_id, title, url, id_matches_url, text, error, n_bytes.
    """
    entries = catalog_read(spark, tables_dir)
    files = read_table(spark, tables_dir, "book_files")
    return attach_texts(entries, files, strip=True).select(*DOCUMENT_COLUMNS)


def load_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog entry with the raw text of its file; failures keep a null text and an error."""
    entries = catalog_read(spark, tables_dir).select("shelf", "pos", "book_id", "url")
    files = read_table(spark, tables_dir, "book_files")
    return attach_texts(entries, files, strip=False).select("shelf", "pos", "book_id", "url", "text", "error")


def write_documents(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the documents table (and the catalog quarantine) under ``out_dir``; return it read back.

    Writing cuts the lineage of text loading: later stages read plain
    Parquet instead of re-running windows over the download log.
    """
    catalog_quarantine(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/catalog_quarantine")
    documents(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/documents")
    return spark.read.parquet(f"{out_dir}/documents")


def corpus_load_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load, strip and write the text of every catalog entry; failed loads stay as rows with an error."""
    return write_documents(spark, tables_dir, out_dir or fresh_dir(spark, "corpus"))


def strip_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct downloaded file with a body, cut to the lines between its markers: file_id, url, text."""
    files = read_table(spark, tables_dir, "book_files").filter(F.col("body").isNotNull())
    distinct = files.select("file_id", "url", "body").dropDuplicates(["file_id"])
    return add_stripped(distinct, "body", "text").select("file_id", "url", "text")


# Reference SQL (DuckDB) over views named after the input tables.
CATALOG_READ_SQL = cat.MANIFEST_ENTRIES_SQL
CATALOG_IDS_READ_SQL = cat.IDS_ENTRIES_SQL
