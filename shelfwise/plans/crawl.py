"""Corpus-building plans over the wiki crawl log and mirror checks.

The crawl is a table of fetched pages; link extraction, shelf membership,
URL resolution and the manifest are joins and aggregations over it, so the
whole catalog build is one distributed plan instead of a page-by-page loop.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators import links as L
from shelfwise.operators.mirror import candidates, resolve
from shelfwise.session import ensure_checkpoint_dir, fresh_dir
from shelfwise.sources import catalog as cat
from shelfwise.sources.tables import read_table


def latest_page_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest successful fetch of each page URL: url, page_id, fetched_at, html."""
    return L.latest_fetch(read_table(spark, tables_dir, "wiki_pages"))


def extract_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link element of each latest page, in page order: url, pos, href, title, label."""
    return L.page_anchors(latest_page_fetch(spark, tables_dir))


def category_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category links of each page minus the nine non-shelf pages: url, pos, href."""
    return L.category_links(extract_anchors(spark, tables_dir))


def shelf_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookshelf links of each page: url, pos, href."""
    return L.shelf_links(extract_anchors(spark, tables_dir))


def absolute_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept shelf and category links as absolute URLs: url, pos, kind, link."""
    return L.absolute_links(extract_anchors(spark, tables_dir))


def union_shelf_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute shelf links of all bookshelf index pages, duplicates kept: index_url, pos, link."""
    latest = latest_page_fetch(spark, tables_dir)
    return L.index_shelf_links(latest, L.absolute_links(L.page_anchors(latest)))


def book_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ebook id of each link whose title carries one: url, pos, book_id."""
    return L.ebook_ids(extract_anchors(spark, tables_dir)).select("url", "pos", "book_id")


def book_ids_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ebook id and label of each ebook link with a label: url, pos, book_id, label."""
    return L.ebook_ids(extract_anchors(spark, tables_dir)).filter(F.col("label").isNotNull())


def _members(latest: DataFrame) -> DataFrame:
    anchor_rows = L.page_anchors(latest)
    shelf_index_links = L.index_shelf_links(latest, L.absolute_links(anchor_rows))
    return L.members(shelf_index_links, L.ebook_ids(anchor_rows))


def shelf_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books of each linked shelf's page in order: shelf, pos, book_id, title."""
    return _members(latest_page_fetch(spark, tables_dir))


def candidate_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three mirror URLs per catalog book id, in the order tried: book_id, priority, url."""
    return candidates(cat.catalog_ids(read_table(spark, tables_dir, "catalog_lines")))


def resolve_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First available mirror file per catalog book id: book_id, priority, url, n_bytes."""
    return resolve(candidate_urls(spark, tables_dir), read_table(spark, tables_dir, "mirror_listing"))


def shelf_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ids-layout shelf: its resolved books in order and their byte total.

    Columns: shelf, books array<struct<pos, book_id, url>>, n_books, n_bytes.
    Each entry is joined to its URL by its own book id.
    """
    lines = read_table(spark, tables_dir, "catalog_lines")
    entries = cat.catalog_ids(lines)
    resolved = resolve(candidates(entries), read_table(spark, tables_dir, "mirror_listing"))
    joined = entries.join(resolved.select("book_id", "url", "n_bytes"), "book_id", "left")
    grouped = joined.groupBy("shelf").agg(
        F.sort_array(F.collect_list(F.when(F.col("url").isNotNull(), F.struct("pos", "book_id", "url")))).alias("books"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("bigint").alias("n_bytes"),
    )
    return grouped.select("shelf", "books", F.size("books").cast("int").alias("n_books"), "n_bytes")


def category_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages reached from the bookshelf index pages over category links, with link distance.

    Breadth-first search as a loop of joins: each round joins the newly
    reached pages to the category edges and anti-joins what is already
    reached.  The loop ends when a round reaches nothing new (its only
    driver-side step is that emptiness check); each round is checkpointed
    so the plan does not grow with the depth of the graph.
    """
    ensure_checkpoint_dir(spark)
    latest = latest_page_fetch(spark, tables_dir).select("url", "html")
    links = L.absolute_links(L.page_anchors(latest)).checkpoint()
    fetched = latest.select("url")
    edges = (
        links.filter(F.col("kind") == "category")
        .select(F.col("url").alias("src"), F.col("link").alias("dst"))
        .join(fetched.withColumnRenamed("url", "dst"), "dst", "left_semi")
        .distinct()
        .checkpoint()
    )
    reached = frontier = fetched.filter(L.is_index_page("url")).withColumn("depth", F.lit(0)).checkpoint()
    for depth in count(1):
        step = (
            frontier.join(edges, frontier["url"] == edges["src"], "inner")
            .select(F.col("dst").alias("url"))
            .distinct()
            .join(reached, "url", "left_anti")
            .withColumn("depth", F.lit(depth))
            .checkpoint()
        )
        if step.isEmpty():
            break
        reached = reached.unionByName(step)  # every part is checkpointed already
        frontier = step
    shelf_counts = links.filter(F.col("kind") == "shelf").groupBy("url").agg(F.count(F.lit(1)).alias("n_shelf_links"))
    return (
        reached.join(shelf_counts, "url", "left")
        .select("url", F.col("depth").cast("int"), F.coalesce("n_shelf_links", F.lit(0)).cast("bigint").alias("n_shelf_links"))
    )


def crawl_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawled URL: fetches, failures, and whether the latest fetch failed."""
    pages = read_table(spark, tables_dir, "wiki_pages")
    failed = (F.col("status") != 200) | F.col("html").isNull()
    per_url = pages.groupBy("url").agg(
        F.count_distinct("page_id").alias("n_fetches"),
        F.count_distinct(F.when(failed, F.col("page_id"))).alias("n_failed"),
        F.max_by(F.struct(F.col("status"), F.col("fetched_at"), failed.alias("failed")),
                 F.struct("fetched_at", "page_id")).alias("_last"),
    )
    return per_url.select(
        "url", "n_fetches", "n_failed",
        F.col("_last.status").alias("last_status"),
        F.col("_last.fetched_at").alias("last_fetched_at"),
        F.col("_last.failed").alias("needs_refetch"),
    )


def build_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest rows built from the crawl and mirror checks (lazy).

    Columns: shelf, pos, book_id, title, url, n_bytes, shelf_bytes.
    """
    latest = latest_page_fetch(spark, tables_dir)
    members = _members(latest)
    resolved = resolve(candidates(members), read_table(spark, tables_dir, "mirror_listing"))
    rows = members.join(resolved.select("book_id", "url", "n_bytes"), "book_id", "inner")
    totals = rows.groupBy("shelf").agg(F.sum("n_bytes").cast("bigint").alias("shelf_bytes"))
    return rows.join(totals, "shelf", "inner").select(
        "shelf", "pos", "book_id", "title", "url", "n_bytes", "shelf_bytes"
    )


def catalog_build_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the shelf manifest from the crawl and mirror checks, write it, and return it read back."""
    out_dir = out_dir or fresh_dir(spark, "catalog-build")
    build_manifest(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/manifest")
    return spark.read.parquet(f"{out_dir}/manifest")


def _escape(text) -> F.Column:
    """Escape a value for a double-quoted literal: backslash, quote, line break."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit('"'), F.lit('\\"'))
    return F.replace(text, F.lit("\n"), F.lit("\\n"))


def manifest_lines(manifest: DataFrame) -> DataFrame:
    """One manifest-layout catalog line per shelf: shelf, line."""
    entry = F.concat(
        F.lit("[["), F.col("book_id").cast("string"), F.lit(' "'), _escape(F.col("title")),
        F.lit('"] "'), _escape(F.col("url")), F.lit('"]'),
    )
    grouped = manifest.groupBy("shelf").agg(
        F.sort_array(F.collect_list(F.struct("pos", entry.alias("entry")))).alias("_entries"),
        F.max("shelf_bytes").alias("shelf_bytes"),
    )
    line = F.concat(
        F.lit('["'), _escape(F.col("shelf")), F.lit('" {:ebooks ('),
        F.array_join(F.transform("_entries", lambda e: e["entry"]), " "),
        F.lit("), :size "), F.coalesce("shelf_bytes", F.lit(0)).cast("string"), F.lit("}]"),
    )
    return grouped.select("shelf", line.alias("line"))


def read_catalog_text(spark: SparkSession, path: str, prefix: str = "ebook_manifest/") -> DataFrame:
    """Read catalog text files as catalog lines: line_id, source_file, line."""
    raw = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_name").alias("_file"))
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.concat(F.lit(prefix), F.col("_file")).alias("source_file"),
        F.col("value").alias("line"),
    )


def manifest_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the crawl-built manifest as catalog lines and read them back with the catalog reader."""
    out_dir = out_dir or fresh_dir(spark, "manifest-export")
    manifest = catalog_build_job(spark, tables_dir, f"{out_dir}/build")
    # Unresolved members leave gaps in pos; the exported lines list entries densely from 0.
    renumbered = manifest.withColumn("pos", F.row_number().over(Window.partitionBy("shelf").orderBy("pos")) - 1)
    manifest_lines(renumbered).select("line").write.mode("overwrite").option("lineSep", "\n").text(f"{out_dir}/lines")
    return cat.catalog_entries(read_catalog_text(spark, f"{out_dir}/lines"))


def catalog_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shelf of the shipped catalog or the live crawl: entry counts and ids added or removed."""
    catalog_side = cat.catalog_ids(read_table(spark, tables_dir, "catalog_lines"))
    crawl_side = shelf_members(spark, tables_dir)
    counts_c = catalog_side.groupBy("shelf").agg(F.count(F.lit(1)).alias("n_catalog"))
    counts_w = crawl_side.groupBy("shelf").agg(F.count(F.lit(1)).alias("n_crawl"))
    ids_c = catalog_side.select("shelf", "book_id").distinct().withColumn("_c", F.lit(True))
    ids_w = crawl_side.select("shelf", "book_id").distinct().withColumn("_w", F.lit(True))
    ids = ids_c.join(ids_w, ["shelf", "book_id"], "full").groupBy("shelf").agg(
        F.count(F.when(F.col("_w") & F.col("_c").isNull(), 1)).alias("n_added"),
        F.count(F.when(F.col("_c") & F.col("_w").isNull(), 1)).alias("n_removed"),
    )
    both = counts_c.join(counts_w, "shelf", "full").join(ids, "shelf", "left")
    return both.select(
        "shelf",
        F.col("n_catalog").isNotNull().alias("in_catalog"),
        F.col("n_crawl").isNotNull().alias("in_crawl"),
        F.coalesce("n_catalog", F.lit(0)).cast("bigint").alias("n_catalog"),
        F.coalesce("n_crawl", F.lit(0)).cast("bigint").alias("n_crawl"),
        F.coalesce("n_added", F.lit(0)).cast("bigint").alias("n_added"),
        F.coalesce("n_removed", F.lit(0)).cast("bigint").alias("n_removed"),
    )


# Reference SQL (DuckDB) over views named after the input tables.
LATEST_PAGE_FETCH_SQL = """
SELECT url, page_id, timezone('UTC', fetched_at) AS fetched_at, html FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM wiki_pages WHERE status = 200 AND html IS NOT NULL
) WHERE rn = 1
"""
CRAWL_STATUS_REPORT_SQL = """
SELECT url, count(DISTINCT page_id) AS n_fetches,
       count(DISTINCT CASE WHEN status <> 200 OR html IS NULL THEN page_id END) AS n_failed,
       arg_max(status, (fetched_at, page_id)) AS last_status,
       timezone('UTC', max(fetched_at)) AS last_fetched_at,
       arg_max(status <> 200 OR html IS NULL, (fetched_at, page_id)) AS needs_refetch
FROM wiki_pages GROUP BY url
"""
CANDIDATE_URLS_SQL = f"""
SELECT book_id, CAST(priority AS INTEGER) AS priority,
       'http://mirror.example.net/' || CASE WHEN book_id < 10 THEN '0'
         ELSE array_to_string(string_split(left(CAST(book_id AS VARCHAR), length(CAST(book_id AS VARCHAR)) - 1), ''), '/') END
       || '/' || CAST(book_id AS VARCHAR) || '/' || CAST(book_id AS VARCHAR) || suffix AS url
FROM (SELECT DISTINCT book_id FROM ({cat.IDS_ENTRIES_SQL}))
CROSS JOIN (VALUES (1, '.txt'), (2, '-8.txt'), (3, '-0.txt')) AS s(priority, suffix)
"""
RESOLVE_URLS_SQL = f"""
WITH latest AS (
  SELECT url, status, n_bytes FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY checked_at DESC, check_id DESC) AS rn FROM mirror_listing
  ) WHERE rn = 1
)
SELECT book_id, priority, url, n_bytes FROM (
  SELECT c.*, l.n_bytes, row_number() OVER (PARTITION BY c.book_id ORDER BY c.priority) AS rn
  FROM ({CANDIDATE_URLS_SQL}) c JOIN latest l ON c.url = l.url WHERE l.status = 200
) WHERE rn = 1
"""
