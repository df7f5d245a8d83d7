"""Fixed schemas and readers for the library's raw input tables.

Every table is read with an explicit schema, so a file whose columns drift
fails loudly at the scan instead of silently changing types downstream, and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, StructType] = {
    # One row per fetch of a wiki page; html is null when the fetch failed.
    "wiki_pages": _schema(
        ("page_id", LongType()),
        ("url", StringType()),
        ("fetched_at", TimestampType()),
        ("status", IntegerType()),
        ("content_type", StringType()),
        ("html", StringType()),
    ),
    # One text line per shelf, in either the manifest or the ids layout.
    "catalog_lines": _schema(
        ("line_id", LongType()),
        ("source_file", StringType()),
        ("line", StringType()),
    ),
    # HEAD checks of candidate mirror file URLs.
    "mirror_listing": _schema(
        ("check_id", LongType()),
        ("url", StringType()),
        ("status", IntegerType()),
        ("n_bytes", LongType()),
        ("checked_at", TimestampType()),
    ),
    # Downloads of book files; body is null when the download failed.
    "book_files": _schema(
        ("file_id", LongType()),
        ("url", StringType()),
        ("fetched_at", TimestampType()),
        ("http_status", IntegerType()),
        ("charset", StringType()),
        ("body", StringType()),
        ("error", StringType()),
    ),
    # Keyword searches, one row per logged search (retries repeat a row).
    "search_log": _schema(
        ("search_id", LongType()),
        ("searched_at", TimestampType()),
        ("logged_at", TimestampType()),
        ("session_id", LongType()),
        ("shelf_url", StringType()),
        ("query", StringType()),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (one Parquet dataset each)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def table_files(tables_dir: str, name: str) -> str:
    """Glob of table ``name``'s data under ``tables_dir``: one Parquet file or a folder of them."""
    return f"{table_path(tables_dir, name)}*"


def stream_table(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Open an input table as a streaming source.

    ``source_dir`` is a folder (or glob) into which Parquet files of table
    ``name`` arrive; each new file is picked up by a later micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source_dir)
