"""Relational TF-IDF: term counts, document frequency, IDF, scores and top terms.

One implementation serves three corpora through ``group_cols``:

* ``[]``: the whole corpus is one collection (N = all documents);
* ``["shelf"]``: each shelf is its own collection (N, df per shelf);
* shelves as documents: term counts are summed per shelf first.

The plan shuffles by document for term counts and by (group, term) for
document frequency, both with map-side partial aggregation, so a large
shelf or a very common term never has its raw rows gathered in one task.
The join of counts to IDF is an equi-join on (group, term); AQE splits a
skewed key.  Top-k uses ``row_number() <= k``, which Spark turns into a
per-partition group limit before the shuffle.

Scores follow ``tf * ln(N / (1 + df))``: zero at df = N - 1 and negative at
df = N.  Both are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import STOP_WORDS, exploded_terms, is_term, terms

DEFAULT_TOP_K = 500


def doc_terms(docs: DataFrame, key_cols: Sequence[str], text_col: str = "text",
              stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Per document: its key columns, ``terms`` (array, repeats kept) and ``n_terms``."""
    tokens = terms(text_col, stop_words)
    return docs.select(*key_cols, tokens.alias("terms")).withColumn("n_terms", F.size("terms"))


def term_counts(docs: DataFrame, key_cols: Sequence[str], text_col: str = "text") -> DataFrame:
    """One row per (document, term) occurring in it: key columns, term, n (occurrences).

    Words are exploded to rows and filtered with column expressions, then
    counted with a map-side partial aggregation per task.
    """
    words = docs.select(*key_cols, exploded_terms(text_col).alias("term")).filter(is_term(F.col("term")))
    # Rows with a null key can never join back to their document, so they are dropped here, where
    # every consumer of the counts sees the same filter; the plans of the consumers then stay
    # identical and Spark computes the counts (and the texts beneath them) once.
    keyed = words.filter(F.col("term").isNotNull())
    for c in key_cols:
        keyed = keyed.filter(F.col(c).isNotNull())
    return keyed.groupBy(*key_cols, "term").agg(F.count(F.lit(1)).alias("n"))


def doc_sizes(counts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Per document with terms: key columns and n_terms (its number of terms, stop words excluded)."""
    return counts.groupBy(*key_cols).agg(F.sum("n").cast("bigint").alias("n_terms"))


def with_tf(rows: DataFrame, sizes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add n_terms and tf = n / n_terms to per-(document, term) rows."""
    return rows.join(sizes, list(key_cols), "inner").withColumn("tf", F.col("n") / F.col("n_terms"))


def doc_frequency(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Documents holding each term (per group): group columns, term, df.

    Counting rows with ``n > 0`` (all of them) keeps ``n`` referenced, so the
    term-count aggregate beneath is the same in every consumer and Spark
    reuses its shuffle instead of recomputing the texts for each one.
    """
    return counts.groupBy(*group_cols, "term").agg(F.count(F.when(F.col("n") > 0, True)).alias("df"))


def corpus_size(docs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame | Column:
    """N: documents per group as a table, or the whole-corpus count as a scalar subquery."""
    if group_cols:
        return docs.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n_docs"))
    return docs.select(F.count(F.lit(1))).scalar()


def idf_table(df_table: DataFrame, n_docs: DataFrame | Column, group_cols: Sequence[str] = ()) -> DataFrame:
    """Adds n_docs and idf = ln(N / (1 + df)) to a document-frequency table."""
    if group_cols:
        with_n = df_table.join(n_docs, list(group_cols), "inner")
    else:
        with_n = df_table.withColumn("n_docs", n_docs)
    return with_n.withColumn("idf", F.log(F.col("n_docs") / (F.lit(1.0) + F.col("df"))))


def weigh(counts: DataFrame, idf: DataFrame, sizes: DataFrame, key_cols: Sequence[str],
          group_cols: Sequence[str] = ()) -> DataFrame:
    """TF-IDF score for every (document, term).

    Counts meet IDF on (group, term); the result then meets the per-document
    sizes on the document key, which also leaves it partitioned by document
    for the top-k window that follows.
    """
    joined = counts.join(idf.select(*group_cols, "term", "df", "n_docs", "idf"), [*group_cols, "term"], "inner")
    return with_tf(joined, sizes, key_cols).withColumn("score", F.col("tf") * F.col("idf"))


def top_terms(scored: DataFrame, key_cols: Sequence[str], k: int = DEFAULT_TOP_K) -> DataFrame:
    """Keep each document's k best terms by score descending, then term; adds ``rank`` from 1."""
    order = Window.partitionBy(*key_cols).orderBy(F.col("score").desc(), F.col("term").asc())
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def tfidf(docs: DataFrame, key_cols: Sequence[str], group_cols: Sequence[str] = (),
          text_col: str = "text", k: int | None = DEFAULT_TOP_K,
          n_docs: DataFrame | Column | None = None) -> DataFrame:
    """TF-IDF of documents, each group of ``group_cols`` being its own corpus.

    ``docs`` holds one row per document (null or empty texts included: they
    count in N but have no terms).  ``n_docs`` overrides N (a table per group
    or a scalar).  Returns key columns, term, n, n_terms, tf, df, n_docs, idf,
    score and, when ``k`` is set, rank (cut to the k best).
    """
    counts = term_counts(docs, key_cols, text_col)
    sizes = doc_sizes(counts, key_cols)
    if n_docs is None:
        n_docs = corpus_size(docs, group_cols)
    idf = idf_table(doc_frequency(counts, group_cols), n_docs, group_cols)
    scored = weigh(counts, idf, sizes, key_cols, group_cols)
    return top_terms(scored, key_cols, k) if k else scored


def tfidf_across_groups(docs: DataFrame, group_col: str = "shelf", text_col: str = "text",
                        k: int | None = DEFAULT_TOP_K, n_groups: Column | None = None) -> DataFrame:
    """TF-IDF with each group as one document; N is the number of groups in ``docs``.

    A group's terms are its documents' terms concatenated, so its term counts
    are the documents' counts summed; counting words per group directly gives
    that without ever building the group's combined text.
    """
    if n_groups is None:
        n_groups = docs.select(F.count_distinct(group_col)).scalar()
    return tfidf(docs, [group_col], (), text_col, k, n_docs=n_groups)
