"""Catalog reader: the JVM-regex parser against a hand-written recursive-descent parser."""

from __future__ import annotations

import pytest

import brute
from conftest import as_dicts
from shelfwise.plans import corpus
from shelfwise.sources import catalog as cat

SETS = ["sf0.001", "sf0.01", "sf0.1", "odd"]


@pytest.mark.parametrize("name", SETS)
def test_catalog_read_matches_brute_force_parser(spark, data_root, name):
    tables = f"{data_root}/{name}"
    got = as_dicts(corpus.catalog_read(spark, tables), sort_by=["shelf", "pos"])
    want = sorted(brute.catalog_entries(tables), key=lambda r: (r["shelf"], r["pos"]))
    assert got == want


@pytest.mark.parametrize("name", SETS)
def test_catalog_ids_read_matches_brute_force_parser(spark, data_root, name):
    tables = f"{data_root}/{name}"
    got = as_dicts(corpus.catalog_ids_read(spark, tables), sort_by=["shelf", "pos"])
    want = sorted(brute.catalog_ids(tables), key=lambda r: (r["shelf"], r["pos"]))
    assert got == want


# Catalog lines made up for the test: escapes, markup-node titles, repeated shelves,
# truncated lines, an id beyond 64 bits and trailing blanks.
ODD_LINES = [
    (1, "ebook_manifest/part-00000",
     '["S1" {:ebooks ([[7 "A \\"quoted\\" \\\\ title\\nA Sequel"] "http://m/0/7/7.txt"] '
     '[[17 {:tag :i, :attrs nil, :content ("Node title")}] "http://m/1/17/17-8.txt"]), :size 99}]  '),
    (2, "ebook_manifest/part-00001", '["S2" {:ebooks (), :size 0}]'),
    (3, "ebook_manifest/part-00001", '["S3" {:ebooks ([[5 "t"] "http://m/0/5/5.txt"]'),
    (4, "ebook_manifest/part-00002", '["S1" {:ebooks ([[8 "newer"] "http://m/0/8/8-0.txt"]), :size 5}]'),
    (5, "ebook_manifest/part-00002", '["S4" {:ebooks ([[99999999999999999999 "big"] "u"]), :size 1}]'),
    (6, "shelf_ids/part-00000", '["S1" (7 17 7)]'),
    (7, "shelf_ids/part-00000", '["S2" ()]'),
    (8, "shelf_ids/part-00000", '["S5" (1 2'),
]


def test_odd_lines(spark, tmp_path):
    lines = spark.createDataFrame(ODD_LINES, "line_id long, source_file string, line string")
    entries = as_dicts(cat.catalog_entries(lines), sort_by=["shelf", "pos"])
    # S1's later line (id 4) wins; S2 has no entries; S3 is truncated; S4's id overflows.
    assert entries == [dict(shelf="S1", pos=0, book_id=8, title="newer", url="http://m/0/8/8-0.txt",
                            shelf_bytes=5, id_matches_url=True)]
    shelves = as_dicts(cat.catalog_shelves(lines), sort_by=["shelf"])
    assert [(s["shelf"], s["n_books"], s["n_bytes"]) for s in shelves] == [("S1", 1, 5), ("S2", 0, 0)]
    quarantined = {r["line_id"] for r in cat.manifest_quarantine(lines).collect()}
    assert quarantined == {3, 5}
    assert {r["line_id"] for r in cat.ids_quarantine(lines).collect()} == {8}
    ids = as_dicts(cat.catalog_ids(lines), sort_by=["shelf", "pos"])
    assert [(r["shelf"], r["pos"], r["book_id"]) for r in ids] == [("S1", 0, 7), ("S1", 1, 17), ("S1", 2, 7)]


def test_titles_decode_like_brute_force(spark):
    lines = spark.createDataFrame(ODD_LINES[:1], "line_id long, source_file string, line string")
    got = [r["title"] for r in as_dicts(cat.catalog_entries(lines), sort_by=["pos"])]
    want = [t for _, t, _ in brute.parse_manifest(ODD_LINES[0][2])[2]]
    assert got == want == ['A "quoted" \\ title\nA Sequel', "Node title"]


def test_titles_with_markup_in_markup(spark):
    # Made-up titles with tags inside tags; the title is the text, not an attribute.
    inner = '"Deep"'
    for tag in ("b", "i", "span", "u"):
        inner = f'{{:tag :{tag}, :attrs {{:class "x{tag}", :style {{:a "1"}}}}, :content ({inner} "rest")}}'
    line = f'["S" {{:ebooks ([[17 {inner}] "http://m/1/17/17.txt"] [[5 "Plain"] "http://m/0/5/5.txt"]), :size 9}}]'
    lines = spark.createDataFrame([(1, "ebook_manifest/part-00000", line)], "line_id long, source_file string, line string")
    assert [(r["book_id"], r["title"]) for r in cat.catalog_entries(lines).orderBy("pos").collect()] == [(17, "Deep"), (5, "Plain")]
