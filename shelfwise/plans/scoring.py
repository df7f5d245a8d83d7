"""TF-IDF plans over the corpus documents (one document per catalog entry).

Documents are identified by (shelf, pos): the same book listed twice is two
documents.  N counts every document, including those whose text is null or
has no terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import split_words as split_words_col
from shelfwise.operators import tfidf as tf
from shelfwise.plans.corpus import catalog_read, documents

DOC_KEY = ["shelf", "pos"]


def split_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's lower-cased words: shelf, pos, words (null for null text)."""
    return documents(spark, tables_dir).select(*DOC_KEY, split_words_col("text").alias("words"))


def terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's terms (stop words and empty pieces dropped): shelf, pos, terms, n_terms."""
    return tf.doc_terms(documents(spark, tables_dir), DOC_KEY).select(
        *DOC_KEY, "terms", F.col("n_terms").cast("int").alias("n_terms")
    )


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (document, term): n, n_terms and tf = n / n_terms."""
    counts = tf.term_counts(documents(spark, tables_dir), DOC_KEY)
    return tf.with_tf(counts, tf.doc_sizes(counts, DOC_KEY), DOC_KEY).select(*DOC_KEY, "term", "n", "n_terms", "tf")


def doc_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of documents of the whole corpus holding each term: term, df."""
    return tf.doc_frequency(tf.term_counts(documents(spark, tables_dir), DOC_KEY))


def idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-corpus IDF per term: term, df, n_docs, idf = ln(N / (1 + df))."""
    docs = documents(spark, tables_dir)
    counts = tf.term_counts(docs, DOC_KEY)
    return tf.idf_table(tf.doc_frequency(counts), tf.corpus_size(docs)).select("term", "df", "n_docs", "idf")


def document_count(spark: SparkSession, tables_dir: str, group_cols=()) -> DataFrame | F.Column:
    """N, counted from the catalog entries (one document per entry) rather than the loaded texts.

    The count is the same, but it does not drag the text-loading joins into
    the plan a second time.
    """
    return tf.corpus_size(catalog_read(spark, tables_dir).select("shelf"), group_cols)


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-corpus TF x IDF for every (document, term), uncut: shelf, pos, term, tf, idf, score."""
    scored = tf.tfidf(documents(spark, tables_dir), DOC_KEY, (), k=None, n_docs=document_count(spark, tables_dir))
    return scored.select(*DOC_KEY, "term", "tf", "idf", "score")


# book_id depends on (shelf, pos) alone; carrying it as a key column costs nothing
# and saves a join back to the documents.
VECTOR_KEY = ["shelf", "pos", "book_id"]


def tfidf_top_terms(spark: SparkSession, tables_dir: str, k: int = tf.DEFAULT_TOP_K) -> DataFrame:
    """Whole-corpus TF-IDF cut to each document's k best terms: shelf, pos, book_id, term, score, rank."""
    top = tf.tfidf(documents(spark, tables_dir), VECTOR_KEY, (), k=k, n_docs=document_count(spark, tables_dir))
    return top.select(*VECTOR_KEY, "term", "score", F.col("rank").cast("int"))


def book_vectors(docs: DataFrame, k: int = tf.DEFAULT_TOP_K, n_docs: DataFrame | None = None) -> DataFrame:
    """Within-shelf TF-IDF vectors of documents: shelf, pos, book_id, term, score, rank.

    ``n_docs`` (shelf, n_docs) may be given when it is cheaper to count
    elsewhere; by default it is counted from ``docs``.
    """
    top = tf.tfidf(docs, VECTOR_KEY, ["shelf"], k=k, n_docs=n_docs)
    return top.select(*VECTOR_KEY, "term", "score", F.col("rank").cast("int"))


def shelf_vectors(docs: DataFrame, k: int = tf.DEFAULT_TOP_K, n_shelves: F.Column | None = None) -> DataFrame:
    """Across-shelf TF-IDF vectors (each shelf one document): shelf, term, score, rank."""
    top = tf.tfidf_across_groups(docs, "shelf", k=k, n_groups=n_shelves)
    return top.select("shelf", "term", "score", F.col("rank").cast("int"))


def within_shelf_vectors(spark: SparkSession, tables_dir: str, k: int = tf.DEFAULT_TOP_K) -> DataFrame:
    """Book vectors of the corpus, with N per shelf counted from the catalog."""
    return book_vectors(documents(spark, tables_dir), k, document_count(spark, tables_dir, ["shelf"]))


def across_shelf_vectors(spark: SparkSession, tables_dir: str, k: int = tf.DEFAULT_TOP_K) -> DataFrame:
    """Shelf vectors of the corpus, with the number of shelves counted from the catalog."""
    n_shelves = catalog_read(spark, tables_dir).select(F.count_distinct("shelf")).scalar()
    return shelf_vectors(documents(spark, tables_dir), k, n_shelves)


def tfidf_within_groups(spark: SparkSession, tables_dir: str, k: int = tf.DEFAULT_TOP_K) -> DataFrame:
    """TF-IDF with each shelf as its own corpus, cut to each book's k best terms."""
    return within_shelf_vectors(spark, tables_dir, k)


def tfidf_across_groups(spark: SparkSession, tables_dir: str, k: int = tf.DEFAULT_TOP_K) -> DataFrame:
    """TF-IDF with each shelf as one document, cut to each shelf's k best terms."""
    return across_shelf_vectors(spark, tables_dir, k)


def group_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shelf's non-null texts joined in pos order with single spaces: shelf, text, n_books, n_texts."""
    docs = documents(spark, tables_dir)
    ordered = F.sort_array(F.collect_list(F.when(F.col("text").isNotNull(), F.struct("pos", "text"))))
    grouped = docs.groupBy("shelf").agg(
        ordered.alias("_parts"),
        F.count(F.lit(1)).alias("n_books"),
        F.count("text").alias("n_texts"),
    )
    return grouped.select(
        "shelf", F.array_join(F.transform("_parts", lambda p: p["text"]), " ").alias("text"), "n_books", "n_texts"
    )
