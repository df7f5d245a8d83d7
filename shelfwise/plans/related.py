"""Books that are alike: recommendations from the saved or computed term vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.related import most_alike
from shelfwise.plans.jobs import saved_book_vectors


def related_books_job(spark: SparkSession, tables_dir: str, vectors_dir: str | None = None, k: int = 10) -> DataFrame:
    """For each book, the k other books of its shelf whose texts are most alike.

    ``vectors_dir`` is a folder that ``vectors_write`` or the shelf analysis has
    filled; it is only read.  Without one, the vectors are computed and saved first.
    """
    vectors = spark.read.parquet(f"{vectors_dir}/book_vectors") if vectors_dir else saved_book_vectors(spark, tables_dir)
    return most_alike(vectors, "shelf", "pos", "book_id", k)
