"""Mirror file resolution: candidate URLs per book id and the first available one.

The mirror check log stands in for HEAD requests: a candidate is available
when its latest check (greatest checked_at, then check_id) returned 200.
Checks arrive out of order and repeat; only the latest one counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.urls import MIRROR_ROOT, MIRROR_SUFFIXES, mirror_url


def candidates(ids: DataFrame, id_col: str = "book_id", root: str = MIRROR_ROOT) -> DataFrame:
    """Three candidate URLs per distinct id, in the order tried: book_id, priority (1-3), url."""
    suffixes = F.array(*[F.struct(F.lit(i + 1).alias("priority"), F.lit(s).alias("suffix"))
                         for i, s in enumerate(MIRROR_SUFFIXES)])
    distinct = ids.select(F.col(id_col).alias("book_id")).filter(F.col("book_id").isNotNull()).distinct()
    exploded = distinct.select("book_id", F.explode(suffixes).alias("c"))
    return exploded.select(
        "book_id",
        F.col("c.priority").cast("int").alias("priority"),
        mirror_url(F.col("book_id"), F.col("c.suffix"), root).alias("url"),
    )


def latest_checks(listing: DataFrame) -> DataFrame:
    """Per URL, its latest check: url, check_id, status, n_bytes, checked_at."""
    order = Window.partitionBy("url").orderBy(F.col("checked_at").desc(), F.col("check_id").desc())
    return (
        listing.select("url", "check_id", "status", "n_bytes", "checked_at")
        .withColumn("_rn", F.row_number().over(order))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def resolve(cands: DataFrame, listing: DataFrame) -> DataFrame:
    """Per id, the lowest-priority available candidate: book_id, priority, url, n_bytes."""
    latest = latest_checks(listing).filter(F.col("status") == 200).select("url", "n_bytes")
    available = cands.join(latest, "url", "inner")
    first = Window.partitionBy("book_id").orderBy(F.col("priority").asc())
    return (
        available.withColumn("_rn", F.row_number().over(first))
        .filter(F.col("_rn") == 1)
        .select("book_id", "priority", "url", "n_bytes")
    )
