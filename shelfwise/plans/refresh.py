"""Incremental refresh of saved book vectors.

Within-shelf TF-IDF makes shelves independent: a shelf's vectors depend only
on its own documents.  A refresh therefore recomputes only shelves whose
documents changed, and it rewrites only the storage buckets that hold them.

Store layout under ``store_dir``::

    versions/<n>-<token>/vectors/bucket=<b>  rewritten buckets of version n
    versions/<n>-<token>/fingerprints        per-shelf document fingerprints
    commits/                                 one row per committed version

A shelf lives in bucket ``pmod(xxhash64(shelf), n_buckets)``.  Each commit
row maps every bucket to the folder that holds its current rows: buckets
without a changed shelf keep pointing at the folder an earlier version
wrote, so a refresh that touches one shelf rewrites one bucket, not the
whole table.  A version becomes visible only when its commit row is
appended, after all its files are written, so a stopped run leaves no
half-updated shelf: readers keep using the previous committed version, and
the next run starts again from it.  Nothing is deleted; an abandoned
attempt's folder is inert.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.corpus import documents
from shelfwise.plans.scoring import book_vectors
from shelfwise.session import fresh_dir


def shelf_fingerprints(docs: DataFrame) -> DataFrame:
    """Per shelf, an order-independent fingerprint of its documents' (pos, book_id, text, error).

    Two 64-bit hashes per document are summed exactly (as decimals) with the
    document count, so any change, addition or removal changes the shelf's
    fingerprint with overwhelming probability, without gathering the shelf.
    """
    cols = [F.col("pos"), F.col("book_id"), F.col("text"), F.col("error")]
    return docs.groupBy("shelf").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("fp1"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("fp2"),
    )


DEFAULT_BUCKETS = 64


def shelf_bucket(n_buckets: int) -> F.Column:
    """Storage bucket of a shelf."""
    return F.pmod(F.xxhash64(F.col("shelf")), F.lit(n_buckets)).cast("int")


def last_commit(spark: SparkSession, store_dir: str) -> dict | None:
    """The latest committed version of the store (version, path, n_buckets, buckets), or None."""
    try:
        commits = spark.read.parquet(f"{store_dir}/commits")
    except AnalysisException:
        return None
    row = commits.orderBy(F.col("version").desc()).limit(1).collect()
    return row[0].asDict(recursive=True) if row else None


def _read_buckets(spark: SparkSession, folders: list[str]) -> DataFrame | None:
    return spark.read.parquet(*folders) if folders else None


def read_saved_vectors(spark: SparkSession, store_dir: str) -> DataFrame:
    """The book vectors of the latest committed version."""
    commit = last_commit(spark, store_dir)
    if commit is None:
        raise FileNotFoundError(f"no committed vectors under {store_dir}")
    saved = _read_buckets(spark, sorted(commit["buckets"].values()))
    return saved if saved is not None else book_vectors_empty(spark)


def book_vectors_empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "shelf string, pos int, book_id bigint, term string, score double, rank int")


def refresh_book_vectors(spark: SparkSession, docs: DataFrame, store_dir: str,
                         n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Bring the saved vectors under ``store_dir`` up to date with ``docs``; return the new version's vectors.

    Shelves whose fingerprint changed (or that appeared or disappeared) are
    recomputed from ``docs``; the buckets holding them are rewritten with the
    other shelves' saved rows; every other bucket is left where it is.

    ``docs`` is written to the shared work folder first.  So its plan runs once, and
    fingerprints and vectors describe the same documents even if the tables
    change meanwhile.
    """
    loaded = fresh_dir(spark, "refresh-documents")
    docs.write.parquet(loaded)
    docs = spark.read.schema(docs.schema).parquet(loaded)
    previous = last_commit(spark, store_dir)
    if previous is not None:
        n_buckets = previous["n_buckets"]
    version = 0 if previous is None else previous["version"] + 1
    path = f"{store_dir}/versions/{version}-{uuid.uuid4().hex[:12]}"
    shelf_fingerprints(docs).write.parquet(f"{path}/fingerprints")
    current = spark.read.parquet(f"{path}/fingerprints")
    old_buckets: dict[int, str] = {} if previous is None else dict(previous["buckets"])
    if previous is None:
        changed = current.select("shelf")
    else:
        old = spark.read.parquet(f"{previous['path']}/fingerprints")
        same = current.join(old, ["shelf", "n_docs", "fp1", "fp2"], "left_semi").select("shelf")
        appeared_or_edited = current.select("shelf").join(same, "shelf", "left_anti")
        removed = old.select("shelf").join(current.select("shelf"), "shelf", "left_anti")
        changed = appeared_or_edited.unionByName(removed)
    # At most n_buckets small integers reach the driver.
    touched = sorted(r["b"] for r in changed.select(shelf_bucket(n_buckets).alias("b")).distinct().collect())
    if touched:
        recomputed = book_vectors(docs.join(changed, "shelf", "left_semi"))
        kept = _read_buckets(spark, [old_buckets[b] for b in touched if b in old_buckets])
        if kept is not None:
            kept = kept.join(changed, "shelf", "left_anti")
            rows = kept.unionByName(recomputed)
        else:
            rows = recomputed
        rows.withColumn("bucket", shelf_bucket(n_buckets)).write.partitionBy("bucket").parquet(f"{path}/vectors")
    buckets = dict(old_buckets)
    for b in touched:
        buckets[b] = f"{path}/vectors/bucket={b}"
    # A touched bucket whose shelves all disappeared has no folder in this version.
    written = {b for b in touched if _has_rows(spark, buckets[b])}
    buckets = {b: f for b, f in buckets.items() if b not in touched or b in written}
    commit = spark.createDataFrame([(version, path, n_buckets, buckets)],
                                   "version long, path string, n_buckets int, buckets map<int,string>")
    commit.withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(f"{store_dir}/commits")
    return read_saved_vectors(spark, store_dir)


def _has_rows(spark: SparkSession, folder: str) -> bool:
    try:
        spark.read.parquet(folder)
    except AnalysisException:
        return False
    return True


def vectors_refresh_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Refresh the saved book vectors of ``store_dir`` from the current tables (a new store builds all)."""
    return refresh_book_vectors(spark, documents(spark, tables_dir), store_dir or fresh_dir(spark, "vector-store"))
