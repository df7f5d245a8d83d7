"""Streaming search volume: hourly counts per shelf scope by event time, late rows included.

The search log arrives in the order the server wrote it (logged_at), while
counts belong to the UTC hour of searched_at.  Each micro-batch appends its
distinct (hour, scope, search, session, blank) keys to a table and then
counts anew the windows that it touched, from all keys stored for them.  So
a row counts however late it arrives, retries count once, and no state grows
in memory.  Keys are stored by day, and a batch reads only the days it touches,
so its cost does not grow with the age of the stream.  The latest count of a
window is the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import fresh_dir
from shelfwise.sources.tables import stream_table, table_files
from shelfwise.streaming.batch_table import (
    last_committed_batch,
    latest_per_key,
    read_batches,
    write_batch,
    write_snapshot,
)

ALL_SHELVES = "*"
WINDOW = ["window_start", "scope"]
KEYS_SCHEMA = "window_start timestamp, scope string, search_id bigint, session_id bigint, is_blank boolean, day int"
COUNTS_SCHEMA = "window_start timestamp, scope string, searches bigint, sessions bigint, blank bigint"


def search_keys(log: DataFrame) -> DataFrame:
    """The distinct keys that hourly counts are made of, with their day since 1970."""
    hour = F.floor(F.unix_seconds("searched_at") / 3600) * 3600
    return log.select(
        F.timestamp_seconds(hour).alias("window_start"),
        F.coalesce(F.col("shelf_url"), F.lit(ALL_SHELVES)).alias("scope"),
        "search_id",
        "session_id",
        (F.col("query").isNull() | F.col("query").rlike(r"(?U)^\s*\z")).alias("is_blank"),
        F.floor(hour / 86400).cast("int").alias("day"),
    ).distinct()


def by_day(keys: DataFrame) -> DataFrame:
    """Bring the keys of a day together, so that it gets few files; a day with very many is split."""
    return keys.hint("rebalance", F.col("day"))


def hourly_counts(keys: DataFrame) -> DataFrame:
    """Searches, sessions and blank searches per (window_start, scope)."""
    return keys.groupBy(*WINDOW).agg(
        F.count_distinct("search_id").alias("searches"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(F.when(F.col("is_blank"), F.col("search_id"))).alias("blank"),
    )


def run_search_volume(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                      max_files_per_batch: int | None = None) -> None:
    """Process every file now in ``source_dir``, updating the windows it reaches, then stop (resumable)."""
    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write_batch(by_day(search_keys(batch)), f"{table_dir}/keys", batch_id, ["day"])
        keys = read_batches(session, f"{table_dir}/keys", KEYS_SCHEMA, batch_id)
        days = keys.where(F.col("batch_id") == batch_id).select("day").distinct().collect()  # as many as there are days
        keys = keys.where(F.col("day").isin([d.day for d in days]))
        touched = keys.where(F.col("batch_id") == batch_id).select(*WINDOW).distinct()
        write_batch(hourly_counts(keys.join(touched, WINDOW, "left_semi")), f"{table_dir}/counts", batch_id)

    (stream_table(spark, source_dir, "search_log", max_files_per_batch).writeStream
     .foreachBatch(update).option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True).start().awaitTermination())


def volume_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current counts per (window_start, scope): searches, sessions and blank searches."""
    return latest_per_key(read_batches(spark, f"{table_dir}/counts", COUNTS_SCHEMA), WINDOW)


def compact(spark: SparkSession, table_dir: str) -> None:
    """Fold every committed batch of counts and keys into snapshots, so later reads skip old updates and repeats."""
    folder = f"{table_dir}/counts"
    upto = last_committed_batch(spark, folder)
    if upto is not None:
        write_snapshot(latest_per_key(read_batches(spark, folder, COUNTS_SCHEMA, upto), WINDOW), folder, upto)
        # A batch commits its keys before its counts, so all keys up to this batch are there.
        keys = f"{table_dir}/keys"
        stored = read_batches(spark, keys, KEYS_SCHEMA, upto).drop("batch_id").distinct()
        write_snapshot(by_day(stored), keys, upto, ["day"])


def search_volume_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the search log through the hourly volume and return the resulting table."""
    out_dir = out_dir or fresh_dir(spark, "search-volume")
    run_search_volume(spark, table_files(tables_dir, "search_log"), f"{out_dir}/volume", f"{out_dir}/checkpoint")
    return volume_table(spark, f"{out_dir}/volume")


# Reference SQL (DuckDB): the same counts computed in one batch over the whole search_log view.
SEARCH_VOLUME_STREAM_SQL = """
SELECT date_trunc('hour', timezone('UTC', searched_at)) AS window_start, coalesce(shelf_url, '*') AS scope,
       count(DISTINCT search_id) AS searches, count(DISTINCT session_id) AS sessions,
       count(DISTINCT search_id) FILTER (WHERE query IS NULL OR regexp_full_match(query, '\\s*')) AS blank
FROM search_log GROUP BY ALL
"""
