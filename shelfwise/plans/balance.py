"""Skew balancing plans: weigh catalog shelves, pack them into bins, place rows by bin.

The catalog stores each shelf's byte size once per shelf (``:size``), so byte
weights take that value once and never sum it over entries.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import terms
from shelfwise.operators.packing import pack
from shelfwise.operators.placement import apply_per_group as run_per_group
from shelfwise.operators.placement import attach_bins, place_by_bin, place_evenly, with_partition
from shelfwise.plans.corpus import catalog_read, documents
from shelfwise.sources import catalog as cat
from shelfwise.sources.tables import read_table

DEFAULT_BINS = 16

# Per-shelf statistics run in Python workers; ship this module's functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _shelves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalog_shelves(read_table(spark, tables_dir, "catalog_lines"))


def weight_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog shelf weighed by its total bytes: shelf, weight."""
    return _shelves(spark, tables_dir).select("shelf", F.col("n_bytes").alias("weight"))


def weight_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog shelf weighed by its number of entries (repeats included): shelf, weight."""
    return _shelves(spark, tables_dir).select("shelf", F.col("n_books").alias("weight"))


def blended_weights(shelves: DataFrame) -> DataFrame:
    """shelf, n_books, n_bytes, weight = n_books / max(n_books) + n_bytes / max(n_bytes).

    The maxima are scalar subqueries over the shelf table; a share whose
    maximum is 0 is 0.
    """
    max_books = shelves.select(F.max("n_books")).scalar()
    max_bytes = shelves.select(F.max("n_bytes")).scalar()

    def share(col: str, top) -> F.Column:
        return F.coalesce(F.try_divide(F.col(col).cast("double"), top.cast("double")), F.lit(0.0))

    return shelves.select("shelf", "n_books", "n_bytes",
                          (share("n_books", max_books) + share("n_bytes", max_bytes)).alias("weight"))


def weight_blended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog shelf weighed by its count share plus its byte share."""
    return blended_weights(_shelves(spark, tables_dir))


def _packed(weights: DataFrame, max_bins: int | None, capacity=None) -> DataFrame:
    placed = pack(weights, key_col="shelf", weight_col="weight", capacity=capacity, max_bins=max_bins)
    return placed.select(F.col("key").alias("shelf"), "weight", "bin_id", "seq")


def pack_first_fit(spark: SparkSession, tables_dir: str, capacity: int | None = None) -> DataFrame:
    """Shelves packed by byte weight with first fit: shelf, weight, bin_id, seq."""
    return _packed(weight_by_size(spark, tables_dir), None, capacity)


def pack_n_bins(spark: SparkSession, tables_dir: str, n: int = DEFAULT_BINS, capacity: int | None = None) -> DataFrame:
    """Shelves packed by byte weight into at most n bins: shelf, weight, bin_id, seq."""
    return _packed(weight_by_size(spark, tables_dir), n, capacity)


def bin_contents(spark: SparkSession, tables_dir: str, n: int = DEFAULT_BINS) -> DataFrame:
    """Each non-empty bin's load and its shelves in placement order."""
    packed = pack_n_bins(spark, tables_dir, n)
    grouped = packed.groupBy("bin_id").agg(
        F.sum("weight").cast("bigint").alias("load"),
        F.count(F.lit(1)).cast("int").alias("n_items"),
        F.sort_array(F.collect_list(F.struct("seq", "shelf"))).alias("_items"),
    )
    return grouped.select("bin_id", "load", "n_items", F.transform("_items", lambda i: i["shelf"]).alias("items"))


def assignment_of(packed: DataFrame) -> DataFrame:
    """shelf, bin_id, n_bins (greatest bin id + 1 over all shelves)."""
    n_bins = packed.select((F.max("bin_id") + 1).cast("int")).scalar()
    return packed.select("shelf", "bin_id", n_bins.alias("n_bins"))


def bin_assignment(spark: SparkSession, tables_dir: str, n: int = DEFAULT_BINS) -> DataFrame:
    """Shelf-to-bin lookup table with the bin count."""
    return assignment_of(pack_n_bins(spark, tables_dir, n))


def placed_entries(entries: DataFrame, assignment: DataFrame, n: int) -> DataFrame:
    """Entries moved to the partition of their shelf's bin, tagged with that partition."""
    return with_partition(place_by_bin(attach_bins(entries, assignment, "shelf", n), n))


def repartition_by_assignment(spark: SparkSession, tables_dir: str, n: int = DEFAULT_BINS) -> DataFrame:
    """Every catalog entry on the partition numbered by its shelf's bin: shelf, pos, book_id, partition."""
    entries = catalog_read(spark, tables_dir).select("shelf", "pos", "book_id")
    placed = placed_entries(entries, bin_assignment(spark, tables_dir, n), n)
    return placed.select("shelf", "pos", "book_id", F.col("partition").cast("int"))


def repartition_even(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Whole shelves spread over n partitions (default: one per shelf) without regard to weight."""
    if n is None:
        n = max(1, _shelves(spark, tables_dir).count())
    entries = catalog_read(spark, tables_dir).select("shelf", "pos", "book_id")
    placed = with_partition(place_evenly(entries, "shelf", n))
    return placed.select("shelf", "pos", "book_id", F.col("partition").cast("int"))


def partition_load_report(spark: SparkSession, tables_dir: str, n: int = DEFAULT_BINS) -> DataFrame:
    """Rows, shelves and byte weight per partition after packing, with max-over-mean and its floor."""
    packed = pack_n_bins(spark, tables_dir, n)
    entries = catalog_read(spark, tables_dir).select("shelf", "pos", "book_id")
    placed = placed_entries(entries, assignment_of(packed), n)
    rows = placed.groupBy("partition").agg(F.count(F.lit(1)).alias("n_rows"))
    shelves = packed.groupBy(F.col("bin_id").alias("partition")).agg(
        F.count(F.lit(1)).alias("n_shelves"), F.sum("weight").cast("bigint").alias("load")
    )
    slots = spark.range(n).select(F.col("id").cast("int").alias("partition"))
    report = (
        slots.join(rows, "partition", "left")
        .join(shelves, "partition", "left")
        .fillna(0, ["n_rows", "n_shelves", "load"])
    )
    total = packed.select(F.sum("weight").cast("double")).scalar()
    largest = packed.select(F.max("weight").cast("double")).scalar()
    max_load = shelves.select(F.max("load").cast("double")).scalar()
    mean = total / F.lit(float(n))
    return report.select(
        F.col("partition").cast("int"),
        "n_rows",
        "n_shelves",
        "load",
        F.coalesce(F.try_divide(max_load, mean), F.lit(0.0)).alias("max_over_mean"),
        F.greatest(F.coalesce(largest, F.lit(0.0)), F.coalesce(mean, F.lit(0.0))).alias("floor"),
    )


def balance_bins(weights: DataFrame, n: int = DEFAULT_BINS, capacity=None) -> DataFrame:
    """Pack shelves by any weight into at most n bins: shelf, weight, bin_id, n_bins.

    ``weights`` holds (shelf, weight) rows, one or more per shelf.  By default a bin
    takes as much as the heaviest shelf weighs, which can leave bins unused; with a
    ``capacity`` of 0 every shelf opens a bin until there are n, and then goes to the
    lightest, which uses all n and loads them evenly.
    """
    packed = _packed(weights.select("shelf", "weight"), n, capacity)
    return assignment_of(packed).join(packed.select("shelf", "weight"), "shelf", "inner")


def _balanced(spark: SparkSession, tables_dir: str, n: int, capacity=None) -> DataFrame:
    bins = balance_bins(weight_blended(spark, tables_dir), n, capacity)
    entries = catalog_read(spark, tables_dir).select("shelf", "pos", "book_id")
    placed = placed_entries(entries, bins.select("shelf", "bin_id"), n)
    observed = placed.groupBy("shelf").agg(F.min("partition").alias("_p"), F.max("partition").alias("_q"))
    return bins.join(observed, "shelf", "left").select(
        "shelf",
        "weight",
        "bin_id",
        "n_bins",
        F.coalesce("_p", "bin_id").cast("int").alias("partition"),
    )


def balance_job(spark: SparkSession, tables_dir: str, n: int = DEFAULT_BINS) -> DataFrame:
    """Blended weights, packing into at most n bins, and each shelf's rows moved to its bin's partition."""
    return _balanced(spark, tables_dir, n)


def balance_job_full_bins(spark: SparkSession, tables_dir: str, n: int = DEFAULT_BINS) -> DataFrame:
    """As ``balance_job``, but with all n bins used and evenly loaded: shelf, weight, bin_id, n_bins, partition.

    ``n_bins`` counts the bins that hold a shelf.
    """
    placed = _balanced(spark, tables_dir, n, capacity=0)
    used = placed.select(F.count_distinct("bin_id").cast("int")).scalar()
    return placed.withColumn("n_bins", used)


def pack_per_scope(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Shelves packed separately within each catalog part file: scope, shelf, weight, bin_id."""
    shelves = _shelves(spark, tables_dir).select("shelf", F.col("source_file").alias("scope"),
                                                 F.col("n_bytes").alias("weight"))
    packed = pack(shelves, key_col="shelf", weight_col="weight", scope_col="scope", max_bins=n)
    return packed.select("scope", F.col("key").alias("shelf"), "weight", "bin_id")


def placement_skew_report(spark: SparkSession, tables_dir: str, n: int = DEFAULT_BINS) -> DataFrame:
    """Max-over-mean partition load as stored in catalog part files versus after packing."""
    shelves = _shelves(spark, tables_dir)
    weights = blended_weights(shelves).join(shelves.select("shelf", "source_file"), "shelf", "inner")
    stored = weights.groupBy("source_file").agg(F.sum("weight").alias("_load")).agg(
        F.lit("stored").alias("placement"),
        F.count(F.lit(1)).cast("int").alias("n_partitions"),
        F.max("_load").alias("max_load"),
        F.sum("_load").alias("_total"),
    )
    packed = balance_bins(blended_weights(shelves), n).groupBy("bin_id").agg(F.sum("weight").alias("_load")).agg(
        F.lit("packed").alias("placement"),
        F.lit(n).cast("int").alias("n_partitions"),
        F.max("_load").alias("max_load"),
        F.sum("_load").alias("_total"),
    )
    both = stored.unionByName(packed).withColumn("mean_load", F.col("_total") / F.col("n_partitions"))
    return both.select(
        "placement", "n_partitions", F.col("max_load").cast("double"), F.col("mean_load").cast("double"),
        F.try_divide(F.col("max_load"), F.col("mean_load")).alias("max_over_mean"),
    )


def shelf_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unevenly books and bytes are spread over catalog shelves (one row)."""
    shelves = _shelves(spark, tables_dir)
    summary = shelves.agg(
        F.count(F.lit(1)).alias("n_shelves"),
        F.sum("n_books").cast("bigint").alias("n_entries"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY n_books)").cast("bigint").alias("median_books"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY n_bytes)").cast("bigint").alias("median_bytes"),
        F.max("n_books").alias("max_books"),
        F.max("n_bytes").alias("max_bytes"),
        F.sum("n_bytes").cast("bigint").alias("total_bytes"),
    )
    return summary.withColumn(
        "max_over_mean_books",
        F.try_divide(F.col("max_books").cast("double"), F.col("n_entries") / F.col("n_shelves")),
    )


SHELF_STATISTICS = "shelf string, bin_id int, n_books bigint, n_terms bigint, n_distinct_terms bigint, max_chars bigint"


def _shelf_statistics(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Term statistics of one whole shelf, gathered from one batch of documents after another."""
    books = n_terms = longest = 0
    distinct: set[str] = set()
    for batch in batches:
        books += len(batch)
        for shelf_terms in batch["terms"].dropna():
            n_terms += len(shelf_terms)
            distinct.update(shelf_terms)
        lengths = batch["n_chars"].dropna()
        longest = max(longest, int(lengths.max()) if len(lengths) else 0)
    bin_id, shelf = key
    yield pd.DataFrame({"shelf": [shelf], "bin_id": [bin_id], "n_books": [books], "n_terms": [n_terms],
                        "n_distinct_terms": [len(distinct)], "max_chars": [longest]})


def shelf_statistics(placed: DataFrame) -> DataFrame:
    """Shelf-level term statistics of documents (shelf, text, bin_id), computed where they were placed."""
    docs = placed.select("shelf", "bin_id", terms("text").alias("terms"), F.length("text").cast("bigint").alias("n_chars"))
    return run_per_group(docs, "shelf", _shelf_statistics, SHELF_STATISTICS)


def apply_per_group(spark: SparkSession, tables_dir: str, n: int = DEFAULT_BINS) -> DataFrame:
    """Shelf-level term statistics computed once per whole shelf on its packed partition."""
    docs = documents(spark, tables_dir).select("shelf", "text")
    return shelf_statistics(place_by_bin(attach_bins(docs, bin_assignment(spark, tables_dir, n), "shelf", n), n))


# Reference SQL (DuckDB) over views named after the input tables.
WEIGHT_BY_SIZE_SQL = f"SELECT shelf, n_bytes AS weight FROM ({cat.CATALOG_SHELVES_SQL})"
WEIGHT_BY_COUNT_SQL = f"SELECT shelf, n_books AS weight FROM ({cat.CATALOG_SHELVES_SQL})"
WEIGHT_BLENDED_SQL = f"""
SELECT shelf, n_books, n_bytes,
       coalesce(CAST(n_books AS DOUBLE) / nullif(max(n_books) OVER (), 0), 0)
       + coalesce(CAST(n_bytes AS DOUBLE) / nullif(max(n_bytes) OVER (), 0), 0) AS weight
FROM ({cat.CATALOG_SHELVES_SQL})
"""
SHELF_SKEW_REPORT_SQL = f"""
SELECT count(*) AS n_shelves, CAST(sum(n_books) AS BIGINT) AS n_entries,
       list_sort(list(n_books))[CAST(ceil(count(*) / 2.0) AS INTEGER)] AS median_books,
       list_sort(list(n_bytes))[CAST(ceil(count(*) / 2.0) AS INTEGER)] AS median_bytes,
       max(n_books) AS max_books, max(n_bytes) AS max_bytes, CAST(sum(n_bytes) AS BIGINT) AS total_bytes,
       max(n_books) / (sum(n_books) / count(*)) AS max_over_mean_books
FROM ({cat.CATALOG_SHELVES_SQL})
"""
