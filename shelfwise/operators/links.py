"""Link extraction over crawled wiki pages: latest fetches, anchors, shelf and category links, ebook ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.html import anchors, attribute, label
from shelfwise.functions.urls import WIKI_BASE, absolute

# Wiki links that are never shelves or shelf categories.
DENYLIST: tuple[str, ...] = (
    "/wiki/Category:DE_B%C3%BCcherregal",
    "/wiki/Category:FR_Genre",
    "/wiki/Category:IT_Biblioteca",
    "/wiki/Category:PT_Prateleira",
    "/wiki/Category:Categories",
    "/wiki/Category:Bookshelf",
    "/wiki/Special:Categories",
    "/wiki/Special:Search",
    "/wiki/Main_Page",
)
CATEGORY_PREFIX = "/wiki/Category"
SHELF_PATTERN = r"(?s)^/wiki/.+\(Bookshelf\)"
EBOOK_ID = r"ebook:([0-9]+)"


def latest_fetch(pages: DataFrame) -> DataFrame:
    """Per URL, the latest successful fetch (status 200, html present): url, page_id, fetched_at, html.

    Ties on fetched_at go to the greatest page_id; copies of one logged fetch
    collapse to one row.
    """
    order = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    good = pages.filter((F.col("status") == 200) & F.col("html").isNotNull())
    return (
        good.select("url", "page_id", "fetched_at", "html")
        .withColumn("_rn", F.row_number().over(order))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def page_anchors(latest: DataFrame) -> DataFrame:
    """One row per anchor of each page, in page order: url, pos, href, title, label."""
    exploded = latest.select("url", F.posexplode(anchors(F.col("html"))).alias("pos", "_a"))
    return exploded.select(
        "url",
        F.col("pos").cast("int").alias("pos"),
        attribute(F.col("_a"), "href").alias("href"),
        attribute(F.col("_a"), "title").alias("title"),
        label(F.col("_a")).alias("label"),
    )


def category_links(anchor_rows: DataFrame) -> DataFrame:
    """Anchors whose href starts with '/wiki/Category' and is not denylisted: url, pos, href."""
    keep = (
        F.col("href").isNotNull()
        & F.col("href").startswith(CATEGORY_PREFIX)
        & ~F.col("href").isin(list(DENYLIST))
    )
    return anchor_rows.filter(keep).select("url", "pos", "href")


def shelf_links(anchor_rows: DataFrame) -> DataFrame:
    """Anchors whose href starts like '/wiki/...(Bookshelf)' and is not denylisted: url, pos, href."""
    keep = F.col("href").isNotNull() & ~F.col("href").isin(list(DENYLIST)) & F.col("href").rlike(SHELF_PATTERN)
    return anchor_rows.filter(keep).select("url", "pos", "href")


def absolute_links(anchor_rows: DataFrame, base: str = WIKI_BASE) -> DataFrame:
    """Kept shelf and category links as absolute URLs: url, pos, kind ('shelf' or 'category'), link."""
    shelves = shelf_links(anchor_rows).withColumn("kind", F.lit("shelf"))
    categories = category_links(anchor_rows).withColumn("kind", F.lit("category"))
    return shelves.unionByName(categories).select("url", "pos", "kind", absolute(F.col("href"), base).alias("link"))


def is_index_page(url) -> F.Column:
    """The two kinds of bookshelf index page."""
    url = F.col(url) if isinstance(url, str) else url
    return url.endswith("/wiki/Category:Bookshelf") | url.contains("title=Category:Bookshelf&")


def index_shelf_links(latest: DataFrame, links: DataFrame) -> DataFrame:
    """Shelf links of every bookshelf index page, duplicates kept: index_url, pos, link."""
    index_urls = latest.select("url").filter(is_index_page("url"))
    return (
        links.filter(F.col("kind") == "shelf")
        .join(index_urls, "url", "left_semi")
        .select(F.col("url").alias("index_url"), "pos", "link")
    )


def ebook_ids(anchor_rows: DataFrame) -> DataFrame:
    """Anchors whose title holds 'ebook:<digits>' (first match, within 64 bits): url, pos, book_id, label."""
    raw = F.regexp_extract(F.col("title"), EBOOK_ID, 1)
    with_id = anchor_rows.filter(F.col("title").isNotNull()).withColumn("book_id", raw.try_cast("bigint"))
    return with_id.filter(F.col("book_id").isNotNull()).select("url", "pos", "book_id", "label")


def members(links: DataFrame, ebook_rows: DataFrame) -> DataFrame:
    """Books of each distinct shelf link's page: shelf, pos (among the page's kept anchors), book_id, title."""
    targets = links.select(F.col("link").alias("url")).distinct()
    labelled = ebook_rows.filter(F.col("label").isNotNull()).join(targets, "url", "left_semi")
    order = Window.partitionBy("url").orderBy("pos")
    return labelled.select(
        F.col("url").alias("shelf"),
        (F.row_number().over(order) - 1).cast("int").alias("pos"),
        "book_id",
        F.col("label").alias("title"),
    )
