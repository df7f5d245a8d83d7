"""Streaming text load: keep, per file URL, the stripped text of its latest good download.

Downloads arrive as a stream of book_files rows.  Every micro-batch reduces
its own rows to one partial per URL (the batch's best good download, already
stripped, and its number of good rows) and appends it to a merge-on-read
text table keyed by URL.  Reading the table merges the partials: the best
download across batches wins and the counts add up.  A failed download
never enters a partial, so it can never replace a good one.

Progress lives in the streaming checkpoint and each batch's partial is
written idempotently, so the query can be stopped and restarted at any
point with no row lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import END_MARKERS, START_MARKERS, add_stripped
from shelfwise.session import fresh_dir
from shelfwise.sources.files import good_downloads
from shelfwise.sources.tables import stream_table, table_files
from shelfwise.streaming.batch_table import last_committed_batch, read_batches, write_batch, write_snapshot

PARTIAL_SCHEMA = "url string, file_id bigint, fetched_at timestamp, text string, n_good bigint"


def _best_first(*keys: str) -> Window:
    return Window.partitionBy(*keys).orderBy(F.col("fetched_at").desc(), F.col("file_id").desc())


def batch_partials(batch: DataFrame, start_markers=START_MARKERS, end_markers=END_MARKERS) -> DataFrame:
    """One row per URL of a batch: its best good download (stripped) and its number of good rows."""
    good = good_downloads(batch)
    counts = good.groupBy("url").agg(F.count(F.lit(1)).alias("n_good"))
    best = (
        good.select("url", "file_id", "fetched_at", "body")
        .withColumn("_rn", F.row_number().over(_best_first("url")))
        .filter(F.col("_rn") == 1)
    )
    best = add_stripped(best, "body", "text", start_markers, end_markers).select("url", "file_id", "fetched_at", "text")
    return best.join(counts, "url", "inner")


def merged_texts(spark: SparkSession, table_dir: str, upto: int | None = None) -> DataFrame:
    """The text table: per URL, the best download over all batches (up to ``upto``) and the total of good rows."""
    partials = read_batches(spark, table_dir, PARTIAL_SCHEMA, upto)
    totals = partials.groupBy("url").agg(F.sum("n_good").alias("n_good"))
    best = (
        partials.withColumn("_rn", F.row_number().over(_best_first("url")))
        .filter(F.col("_rn") == 1)
        .select("url", "file_id", "fetched_at", "text")
    )
    return best.join(totals, "url", "inner").select("url", "file_id", "fetched_at", "text",
                                                    F.col("n_good").cast("bigint"))


def run_text_load(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                  max_files_per_batch: int | None = None) -> None:
    """Process every file now in ``source_dir`` into the text table, then stop (resumable)."""
    stream = stream_table(spark, source_dir, "book_files", max_files_per_batch)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch_partials(batch), table_dir, batch_id)

    query = (
        stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def text_load_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream book_files through the text load and return the resulting text table."""
    out_dir = out_dir or fresh_dir(spark, "text-load")
    run_text_load(spark, table_files(tables_dir, "book_files"), f"{out_dir}/texts", f"{out_dir}/checkpoint")
    return merged_texts(spark, f"{out_dir}/texts")


def compact(spark: SparkSession, table_dir: str) -> None:
    """Fold every committed batch into one snapshot so later reads skip the old partials."""
    upto = last_committed_batch(spark, table_dir)
    if upto is not None:
        write_snapshot(merged_texts(spark, table_dir, upto), table_dir, upto)
