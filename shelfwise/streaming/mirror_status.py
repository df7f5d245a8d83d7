"""Streaming mirror status: keep each URL's latest check, merging rows that arrive late.

Checks arrive out of order.  Each micro-batch reduces its rows to one
partial per URL (its latest check by checked_at, then check_id, and its
number of checks) and appends it to a merge-on-read status table keyed by
URL.  Reading merges the partials with the same order, so a late row
replaces the kept one only if it is later, whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.session import fresh_dir
from shelfwise.sources.tables import stream_table, table_files
from shelfwise.streaming.batch_table import last_committed_batch, read_batches, write_batch, write_snapshot

PARTIAL_SCHEMA = "url string, check_id bigint, status int, n_bytes bigint, checked_at timestamp, n_checks bigint"


def _latest_first() -> Window:
    return Window.partitionBy("url").orderBy(F.col("checked_at").desc(), F.col("check_id").desc())


def batch_partials(batch: DataFrame) -> DataFrame:
    """One row per URL of a batch: its latest check and its number of checks."""
    counts = batch.groupBy("url").agg(F.count(F.lit(1)).alias("n_checks"))
    latest = (
        batch.select("url", "check_id", "status", "n_bytes", "checked_at")
        .withColumn("_rn", F.row_number().over(_latest_first()))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )
    return latest.join(counts, "url", "inner")


def merged_status(spark: SparkSession, table_dir: str, upto: int | None = None) -> DataFrame:
    """The status table: per URL, the latest check over all batches (up to ``upto``) and the number of checks."""
    partials = read_batches(spark, table_dir, PARTIAL_SCHEMA, upto)
    totals = partials.groupBy("url").agg(F.sum("n_checks").cast("bigint").alias("n_checks"))
    latest = (
        partials.withColumn("_rn", F.row_number().over(_latest_first()))
        .filter(F.col("_rn") == 1)
        .select("url", "check_id", "status", "n_bytes", "checked_at")
    )
    return latest.join(totals, "url", "inner").withColumn("available", F.col("status") == 200)


def run_mirror_status(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                      max_files_per_batch: int | None = None) -> None:
    """Process every file now in ``source_dir`` into the status table, then stop (resumable)."""
    stream = stream_table(spark, source_dir, "mirror_listing", max_files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch_partials(batch), table_dir, batch_id)

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def mirror_status_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream mirror_listing through the status merge and return the resulting status table."""
    out_dir = out_dir or fresh_dir(spark, "mirror-status")
    run_mirror_status(spark, table_files(tables_dir, "mirror_listing"), f"{out_dir}/status", f"{out_dir}/checkpoint")
    return merged_status(spark, f"{out_dir}/status")



def compact(spark: SparkSession, table_dir: str) -> None:
    """Fold every committed batch into one snapshot so later reads skip the old partials."""
    upto = last_committed_batch(spark, table_dir)
    if upto is not None:
        write_snapshot(merged_status(spark, table_dir, upto).drop("available"), table_dir, upto)


# Reference SQL (DuckDB): the same table computed in one batch over the whole mirror_listing view.
MIRROR_STATUS_STREAM_SQL = """
SELECT url, check_id, status, n_bytes, timezone('UTC', checked_at) AS checked_at, n_checks, status = 200 AS available
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY checked_at DESC, check_id DESC) AS rn,
             count(*) OVER (PARTITION BY url) AS n_checks FROM mirror_listing)
WHERE rn = 1
"""
