"""Downloaded book files: choose each URL's download and attach texts to catalog entries.

A URL may have been downloaded several times (a failure then a retry, a later
revision, or the same download logged twice).  The chosen download is the
latest good one; a failed download never replaces a good one.  The choice is
made with ``row_number() ... = 1`` windows, which Spark plans with a partial
per-partition group limit before the shuffle, so a URL fetched very many
times does not pile its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import END_MARKERS, START_MARKERS, add_stripped, utf8_length
from shelfwise.operators.placement import place_by_bin, with_partition

NOT_DOWNLOADED = "not downloaded"


def good_downloads(files: DataFrame) -> DataFrame:
    """Rows of book_files with HTTP 200 and a body."""
    return files.filter((F.col("http_status") == 200) & F.col("body").isNotNull())


def latest_good_download(files: DataFrame) -> DataFrame:
    """Per URL, its latest good download (greatest fetched_at, then file_id).

    Columns: url, file_id, fetched_at, body.  Copies of one logged download
    collapse to one row.
    """
    latest = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("file_id").desc())
    return (
        good_downloads(files)
        .select("url", "file_id", "fetched_at", "body")
        .withColumn("_rn", F.row_number().over(latest))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def latest_error(files: DataFrame) -> DataFrame:
    """Per URL, the error message of its latest row of any status: url, last_error, _has_row."""
    latest = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("file_id").desc())
    return (
        files.select("url", "file_id", "fetched_at", "error")
        .withColumn("_rn", F.row_number().over(latest))
        .filter(F.col("_rn") == 1)
        .select("url", F.col("error").alias("last_error"), F.lit(True).alias("_has_row"))
    )


#: Entries of one URL that share a copy of its text; further ones get another copy in another task.
ENTRIES_PER_COPY = 64


def _sent(wanted: DataFrame, files: DataFrame) -> DataFrame:
    """The good downloads of every wanted (url, place), to be sent there; others stay in their scan."""
    places = wanted.groupBy("url").agg(F.collect_set("place").alias("places"))
    return good_downloads(files).join(places, "url").select("url", "fetched_at", "file_id", "body", F.explode("places").alias("place"))


def _received(sent: DataFrame, strip: bool, start_markers, end_markers) -> DataFrame:
    """(url, place, text, n_bytes) of the latest download at each place; one logged twice counts once."""
    latest = Window.partitionBy("place", "url").orderBy(F.col("fetched_at").desc(), F.col("file_id").desc())
    chosen = sent.withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") == 1).withColumn("n_bytes", utf8_length("body"))
    texts = add_stripped(chosen, "body", "text", start_markers, end_markers) if strip else chosen.withColumn("text", F.col("body"))
    return texts.select("url", "place", "text", "n_bytes")


def _with_errors(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Entries with ``_why``: what to report if their URL has no text."""
    joined = entries.join(latest_error(files), "url", "left")
    return joined.withColumn("_why", F.when(F.col("_has_row"), F.col("last_error")).otherwise(F.lit(NOT_DOWNLOADED))).drop(
        "last_error", "_has_row")


def _finished(joined: DataFrame) -> DataFrame:
    return joined.withColumn("error", F.when(F.col("text").isNull(), F.col("_why"))).drop("_why", "place")


def attach_texts(entries: DataFrame, files: DataFrame, strip: bool = True,
                 start_markers=START_MARKERS, end_markers=END_MARKERS) -> DataFrame:
    """Attach to every entry the text of its URL's chosen download.

    ``entries`` needs a ``url`` column; every entry is kept.  Adds ``text``
    (the stripped body when ``strip``, else the raw body), ``error`` (null on
    success, else the URL's latest error or 'not downloaded') and ``n_bytes``
    (UTF-8 length of the chosen body).  A URL with very many entries is copied
    to several tasks, ``ENTRIES_PER_COPY`` entries each.
    """
    turn = F.row_number().over(Window.partitionBy("url").orderBy(*[c for c in entries.columns if c != "url"] or ["url"])) - 1
    spread = entries.withColumn("place", F.floor(turn / ENTRIES_PER_COPY).cast("int"))
    texts = _received(_sent(spread.select("url", "place"), files), strip, start_markers, end_markers)
    # The join needs this exchange anyway; asking for it keeps the work on long texts on
    # every core when the texts turn out small enough to broadcast.
    parallelism = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _finished(_with_errors(spread, files).repartition(parallelism, "url", "place").join(texts, ["url", "place"], "left"))


def attach_placed_texts(entries: DataFrame, files: DataFrame, n_partitions: int, bin_col: str = "bin_id") -> DataFrame:
    """Place narrow entries on the partition numbered by their bin, then bring the texts there.

    Gives the columns of ``attach_texts`` with stripped texts, and ``partition``: where
    each row is once its text is loaded.  Texts go straight from their scan to the bins
    that want them; the join of both sides keeps the placement.
    """
    placed = place_by_bin(_with_errors(entries, files).withColumn("place", F.col(bin_col)), n_partitions, "place")
    wanted = entries.select("url", F.col(bin_col).alias("place"))
    texts = _received(place_by_bin(_sent(wanted, files), n_partitions, "place"), True, START_MARKERS, END_MARKERS)
    return _finished(with_partition(placed.join(texts, ["place", "url"], "left")))
