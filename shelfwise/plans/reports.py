"""Reports over the catalog, the downloads, the corpus and the search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import END_MARKERS, START_MARKERS, add_stripped, exploded_terms, is_term
from shelfwise.operators import tfidf as tf
from shelfwise.operators.mirror import candidates, resolve
from shelfwise.plans.corpus import catalog_read, documents
from shelfwise.plans.scoring import across_shelf_vectors, within_shelf_vectors
from shelfwise.session import fresh_dir
from shelfwise.sources import catalog as cat
from shelfwise.sources.files import good_downloads
from shelfwise.sources.tables import read_table

UNTITLED = "(untitled)"
# U+FFFD, left in a text where a decoder met bytes it could not decode.
REPLACEMENT_CHARACTER = "\ufffd"


def term_vector_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each book's within-shelf term vector as one term -> score map: shelf, pos, book_id, vector, n_terms."""
    vectors = within_shelf_vectors(spark, tables_dir)
    maps = vectors.groupBy("shelf", "pos", "book_id").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "score"))).alias("vector")
    )
    return maps.withColumn("n_terms", F.size("vector").cast("int"))


def shelf_vector_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shelf's across-shelf term vector as one term -> score map: shelf, vector, n_terms.

    The shelf-level counterpart of term_vector_maps, ready to export or to
    score whole-library searches without recomputing shelf vectors.
    """
    vectors = across_shelf_vectors(spark, tables_dir)
    maps = vectors.groupBy("shelf").agg(F.map_from_entries(F.collect_list(F.struct("term", "score"))).alias("vector"))
    return maps.withColumn("n_terms", F.size("vector").cast("int"))


def book_files_quality(spark: SparkSession, tables_dir: str,
                       start_markers=START_MARKERS, end_markers=END_MARKERS, out_dir: str | None = None) -> DataFrame:
    """Write every problem of every downloaded file to the quarantine table, one row per (file_id, reason).

    Returns the table read back from ``out_dir`` (a fresh folder by default).

    Each row is checked where it was read (narrow); only small flags are
    shuffled to group the rows of one file_id, never the bodies.
    """
    files = read_table(spark, tables_dir, "book_files")
    body = F.col("body")
    marked = add_stripped(files, "body", "_stripped", start_markers, end_markers, flags=True)
    flags = marked.select(
        "file_id",
        "url",
        (F.col("http_status").isNull() | (F.col("http_status") != 200) | body.isNull()).alias("failed"),
        F.coalesce(body.contains(REPLACEMENT_CHARACTER), F.lit(False)).alias("replacement_chars"),
        (body.isNotNull() & ~F.col("has_start_marker")).alias("no_start_marker"),
        (body.isNotNull() & F.col("has_start_marker") & ~F.col("has_end_marker")).alias("no_end_marker"),
        F.col("charset").isNull().alias("charset_unknown"),
    )
    reasons = ["failed", "replacement_chars", "no_start_marker", "no_end_marker", "charset_unknown"]
    per_file = flags.groupBy("file_id").agg(
        F.min("url").alias("url"),
        (F.count(F.lit(1)) > 1).alias("logged_twice"),
        *[F.max(r).alias(r) for r in reasons],
    )
    listed = F.array(*[F.when(F.col(r), F.lit(r)) for r in ["failed", "logged_twice", *reasons[1:]]])
    found = per_file.select("file_id", "url", F.explode(F.filter(listed, lambda r: r.isNotNull())).alias("reason"))
    path = f"{out_dir or fresh_dir(spark, 'book-files-quality')}/quarantine"
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def mirror_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ids-layout shelf: listed books, how many resolve to a mirror file, and how many were downloaded."""
    entries = cat.catalog_ids(read_table(spark, tables_dir, "catalog_lines"))
    resolved = resolve(candidates(entries), read_table(spark, tables_dir, "mirror_listing"))
    downloaded = good_downloads(read_table(spark, tables_dir, "book_files")).select("url").distinct()
    resolved = resolved.join(downloaded.withColumn("_dl", F.lit(True)), "url", "left")
    joined = entries.join(resolved.select("book_id", "url", "n_bytes", "_dl"), "book_id", "left")
    return joined.groupBy("shelf").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count("url").alias("n_resolved"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("bigint").alias("resolved_bytes"),
        F.count(F.when(F.col("_dl"), 1)).alias("n_downloaded"),
    )


def book_title_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A title for every listed book id (from its first manifest entry), with a default."""
    lines = read_table(spark, tables_dir, "catalog_lines")
    ids = cat.catalog_ids(lines).select("book_id").distinct()
    titles = cat.catalog_entries(lines).groupBy("book_id").agg(
        F.min_by("title", F.struct("shelf", "pos")).alias("_title"), F.lit(True).alias("found")
    )
    return ids.join(titles, "book_id", "left").select(
        "book_id",
        F.when(F.col("found"), F.col("_title")).otherwise(F.lit(UNTITLED)).alias("title"),
        F.coalesce("found", F.lit(False)).alias("found"),
    )


def searched_shelf_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog entries of shelves searched within, with the shelf's distinct searches."""
    log = read_table(spark, tables_dir, "search_log").filter(F.col("shelf_url").isNotNull())
    searched = log.groupBy(F.col("shelf_url").alias("shelf")).agg(F.count_distinct("search_id").alias("searches"))
    return catalog_read(spark, tables_dir).join(searched, "shelf", "inner").select("shelf", "pos", "book_id", "searches")


def corpus_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-corpus totals: shelves, entries, distinct books, loaded texts, terms and vocabulary.

    Entry totals come from the catalog alone; loaded texts are counted on
    the download size (no stripping needed); term totals come from the
    per-(document, term) counts, so the texts are tokenised once.
    """
    entries = catalog_read(spark, tables_dir)
    docs = documents(spark, tables_dir)
    counts = tf.term_counts(docs, ["shelf", "pos"])
    loaded = docs.select(F.count("n_bytes")).scalar()
    n_terms = counts.select(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")).scalar()
    vocabulary = counts.select(F.count_distinct("term")).scalar()
    totals = entries.agg(
        F.count_distinct("shelf").alias("n_shelves"),
        F.count(F.lit(1)).alias("n_entries"),
        F.count_distinct("book_id").alias("n_distinct_books"),
    )
    return totals.select("n_shelves", "n_entries", "n_distinct_books", loaded.alias("n_with_text"),
                         n_terms.alias("n_terms"), vocabulary.alias("n_distinct_terms"))


def catalog_pairing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per manifest shelf: entries whose URL belongs to another book, where the shift starts, ids lost."""
    lines = read_table(spark, tables_dir, "catalog_lines")
    entries = cat.catalog_entries(lines)
    per_shelf = entries.groupBy("shelf").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count(F.when(~F.col("id_matches_url"), 1)).alias("n_mismatched"),
        F.min(F.when(~F.col("id_matches_url"), F.col("pos"))).cast("int").alias("first_mismatch_pos"),
    )
    listed = cat.ids_shelves(lines)
    return per_shelf.join(listed, "shelf", "left").select(
        "shelf", "n_entries", "n_mismatched", "first_mismatch_pos", "n_listed",
        (F.col("n_listed") - F.col("n_entries")).alias("n_lost"),
    )


def vocabulary_size_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct terms per shelf (HyperLogLog++, relative error ``rsd``), with exact book counts."""
    words = documents(spark, tables_dir).select("shelf", exploded_terms("text").alias("term"))
    books = catalog_read(spark, tables_dir).groupBy("shelf").agg(F.count(F.lit(1)).alias("n_books"))
    estimates = words.filter(is_term(F.col("term"))).groupBy("shelf").agg(
        F.approx_count_distinct("term", rsd).alias("distinct_terms")
    )
    return books.join(estimates, "shelf", "left").select(
        "shelf", "n_books", F.coalesce("distinct_terms", F.lit(0)).cast("bigint").alias("distinct_terms")
    )


def term_doc_frequency_approx(spark: SparkSession, tables_dir: str, support: float = 0.0075) -> DataFrame:
    """Frequent terms of the whole corpus with their document frequency.

    Document frequency is counted with a map-side combined aggregation (one
    partial count per term per task crosses the shuffle), which is already
    the cheap way to count at scale; terms whose df reaches ``support`` x N
    are kept.  The threshold sits between the 0.5% and 1% bounds, so every
    term at 1% or above is reported and none below 0.5%.
    """
    counts = tf.term_counts(documents(spark, tables_dir), ["shelf", "pos"])
    n_docs = catalog_read(spark, tables_dir).select(F.count(F.lit(1))).scalar()
    df = tf.doc_frequency(counts).withColumnRenamed("df", "df_est")
    return df.filter(F.col("df_est") >= F.lit(support) * n_docs)


def book_size_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of downloaded book sizes per shelf."""
    sizes = documents(spark, tables_dir).filter(F.col("n_bytes").isNotNull())
    quantiles = sizes.groupBy("shelf").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("n_bytes", [0.5, 0.9], accuracy).alias("_q"),
    )
    return quantiles.select("shelf", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                            F.col("_q")[1].cast("bigint").alias("p90"))


# Reference SQL (DuckDB) over views named after the input tables.
BOOK_TITLE_LOOKUP_SQL = f"""
SELECT i.book_id, CASE WHEN t.book_id IS NULL THEN '{UNTITLED}' ELSE t.title END AS title, t.book_id IS NOT NULL AS found
FROM (SELECT DISTINCT book_id FROM ({cat.IDS_ENTRIES_SQL})) i
LEFT JOIN (SELECT book_id, arg_min(title, (shelf, pos)) AS title FROM ({cat.MANIFEST_ENTRIES_SQL}) GROUP BY book_id) t
  ON i.book_id = t.book_id
"""
CATALOG_PAIRING_REPORT_SQL = f"""
SELECT e.shelf, e.n_entries, e.n_mismatched, e.first_mismatch_pos, l.n_listed, l.n_listed - e.n_entries AS n_lost
FROM (SELECT shelf, count(*) AS n_entries, count(*) FILTER (WHERE NOT id_matches_url) AS n_mismatched,
             CAST(min(pos) FILTER (WHERE NOT id_matches_url) AS INTEGER) AS first_mismatch_pos
      FROM ({cat.MANIFEST_ENTRIES_SQL}) GROUP BY shelf) e
LEFT JOIN (SELECT shelf, count(book_id) AS n_listed FROM ({cat.IDS_ENTRIES_SQL}) GROUP BY shelf) l ON e.shelf = l.shelf
"""
SEARCHED_SHELF_ENTRIES_SQL = f"""
SELECT e.shelf, e.pos, e.book_id, s.searches
FROM ({cat.MANIFEST_ENTRIES_SQL}) e
JOIN (SELECT shelf_url, count(DISTINCT search_id) AS searches FROM search_log
      WHERE shelf_url IS NOT NULL GROUP BY shelf_url) s ON e.shelf = s.shelf_url
"""
