"""Inputs that look alike to a careless pattern: wide characters, quoted markup, fractions, odd line breaks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.html import anchors, attribute, label
from shelfwise.functions.text import add_stripped
from shelfwise.operators.packing import pack_items
from shelfwise.plans import crawl, reports
from shelfwise.sources.catalog import catalog_entries


def test_boilerplate_with_characters_beyond_the_basic_plane(spark):
    body = "🦉🦉 head\nProduced by X\n🦉 one 🦉🦉\ntwo 🦉\nEnd of the Open Shelf\ntail"
    df = spark.createDataFrame([(body,), ("Produced by X",), ("🦉\nProduced by X\n🦉",)], "body string")
    assert [r.text for r in add_stripped(df, "body").select("text").collect()] == ["🦉 one 🦉🦉 two 🦉", "", "🦉"]


@pytest.mark.parametrize("html, href, text", [
    ("""<a title="see href='/x' now" href="/y">t</a>""", "/y", "t"),
    ("<a href='/z'><span><span>x</span>y</span>tail</a>", "/z", "xy"),
    ("<a data-href='/no' HREF = \"/a&amp;b\"><i>open</a>", "/a&b", ""),
])
def test_anchor_parts(spark, html, href, text):
    anchor = F.element_at(anchors(F.col("html")), 1)
    row = spark.createDataFrame([(html,)], "html string").select(attribute(anchor, "href"), label(anchor)).first()
    assert tuple(row) == (href, text)


def test_fractional_weights_follow_the_sum_rule():
    rng = random.Random(5)
    for _ in range(1500):
        weights = sorted((rng.randint(1, 30) / 10 for _ in range(12)), reverse=True)
        loads, want = [0], []
        for w in weights:
            b = next((i for i, load in enumerate(loads) if load + w <= weights[0]), len(loads))
            loads += [0] * (b == len(loads))
            loads[b] += w
            want.append(b)
        assert pack_items(weights) == want


def test_export_keeps_titles_with_any_line_break(spark, scratch):
    rows = [("S", 0, 7, "a\r\nb", "u", None), ("S", 1, 8, "c", "v", None)]
    manifest = spark.createDataFrame(rows, "shelf string, pos int, book_id long, title string, url string, shelf_bytes long")
    crawl.manifest_lines(manifest).select("line").write.option("lineSep", "\n").text(f"{scratch}/lines")
    got = catalog_entries(crawl.read_catalog_text(spark, f"{scratch}/lines")).orderBy("pos").collect()
    assert [(r.book_id, r.title) for r in got] == [(7, "a\r\nb"), (8, "c")]


def test_coverage_counts_files_of_unknown_size(spark, data_root):
    got = reports.mirror_coverage_report(spark, f"{data_root}/odd")
    resolved = crawl.resolve_urls(spark, f"{data_root}/odd").where("url is not null").select("book_id").distinct()
    entries = reports.cat.catalog_ids(reports.read_table(spark, f"{data_root}/odd", "catalog_lines"))
    want = entries.join(resolved, "book_id").groupBy("shelf").count()
    assert {r.shelf: r.n_resolved for r in got.collect() if r.n_resolved} == {r.shelf: r["count"] for r in want.collect()}
