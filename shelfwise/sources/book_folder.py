"""Read downloaded book files straight from a folder tree (or bucket prefix).

Mirrors store a book at ``{root}/{path}/{id}/{id}{suffix}``.  When the files
themselves sit in storage under the same layout, this reader turns them into
rows of the ``book_files`` schema, so every text plan (attach_texts, the
corpus load, the text stream) works on them unchanged.  Files are read by
Spark's ``binaryFile`` source on the executors; a file whose bytes are not
valid UTF-8 is kept with U+FFFD in place of the bad bytes, never dropped and
never failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.urls import MIRROR_ROOT


def read_book_folder(spark: SparkSession, folder: str, url_root: str = MIRROR_ROOT,
                     pattern: str = "*.txt") -> DataFrame:
    """Book files under ``folder`` as book_files rows.

    url: ``url_root`` + the file's path below ``folder``; fetched_at: the
    file's modification time; http_status 200; charset 'utf-8'; body: the
    decoded text; error null; file_id: a hash of path and modification time.
    """
    base = folder.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(base)
    )
    relative = F.regexp_extract(F.col("path"), r"^.*?" + _quoted_tail(base) + r"/(.*)$", 1)
    return files.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.concat(F.lit(url_root.rstrip("/") + "/"), relative).alias("url"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.lit("utf-8").alias("charset"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
        F.lit(None).cast("string").alias("error"),
    )


def _quoted_tail(folder: str) -> str:
    """The last component of ``folder`` as a literal regex (paths may gain a scheme prefix)."""
    return "\\Q" + folder.rsplit("/", 1)[-1] + "\\E"
