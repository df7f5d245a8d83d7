"""Boilerplate stripping and tokenising against line-by-line Python."""

from __future__ import annotations

import pytest

import brute
from shelfwise.functions.text import add_stripped, split_words, terms
from shelfwise.sources.tables import read_table

# Book bodies made up for the test; '/' in the case table marks a line break.
CASES = [
    ("header\nProduced by X\none\ntwo\nEnd of the Open Shelf\ntail", "one two"),
    ("one\ntwo", ""),
    ("Produced by X\none\ntwo", "one two"),
    ("E-text prepared by Y\nProduced by X\nbody", "Produced by X body"),
    ("End of the Open Shelf\nProduced by X\nbody", "body"),
    ("produced by X\nbody", ""),
    ("Produced by X\r\na\r\n\r\nb\r\n", "a  b"),
    ("Produced by X\ra\rb\r End of this Open Shelf\rz", "a b"),
    ("Produced by X\nend\n\n", "end "),
    ("Produced by X", ""),
    ("x\nProduced by X\n End of this Open Shelf", ""),
    ("*** BEGIN OF THE OPEN SHELF EBOOK T ***\nbody *** END OF THE OPEN SHELF EBOOK\n*** END OF THE OPEN SHELF EBOOK", "body *** END OF THE OPEN SHELF EBOOK"),
    ("", ""),
]


def test_strip_cases(spark):
    df = spark.createDataFrame([(i, body) for i, (body, _) in enumerate(CASES)], "i int, body string")
    got = {r["i"]: r["text"] for r in add_stripped(df, "body").collect()}
    for i, (body, want) in enumerate(CASES):
        assert got[i] == want == brute.strip(body), body


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_strip_matches_brute_force_on_book_files(spark, data_root, name):
    files = read_table(spark, f"{data_root}/{name}", "book_files").filter("body is not null")
    rows = add_stripped(files, "body").select("body", "text").collect()
    assert rows
    for r in rows:
        assert r["text"] == brute.strip(r["body"])


WORD_CASES = ["The cat sat. The cat ran!", "cat and dog", "Cat café", "the and of", "!!!", "", "!ab", "ab!",
              "x_1 Y2 αβγ naïve don't", None]


def test_words_and_terms(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(WORD_CASES)], "i int, t string")
    got = {r["i"]: (r["w"], r["terms"]) for r in df.select("i", split_words("t").alias("w"),
                                                             terms("t").alias("terms")).collect()}
    for i, t in enumerate(WORD_CASES):
        assert got[i] == (brute.split_words(t), brute.terms(t)), t


def test_book_folder_reader(spark, tmp_path):
    from shelfwise.sources.book_folder import read_book_folder
    from shelfwise.sources.files import attach_texts

    # Book files made up for the test, laid out like the mirror; one holds invalid UTF-8.
    root = tmp_path / "mirror"
    (root / "1" / "17").mkdir(parents=True)
    (root / "0" / "6").mkdir(parents=True)
    (root / "1" / "17" / "17.txt").write_text("head\nProduced by X\nbody line\n", encoding="utf-8")
    (root / "0" / "6" / "6-8.txt").write_bytes(b"Produced by Y\ncaf\xe9 au lait\n")
    (root / "0" / "6" / "notes.md").write_text("ignored")
    files = read_book_folder(spark, str(root))
    got = {r["url"]: r["body"] for r in files.collect()}
    assert got == {
        "http://mirror.example.net/1/17/17.txt": "head\nProduced by X\nbody line\n",
        "http://mirror.example.net/0/6/6-8.txt": "Produced by Y\ncaf\ufffd au lait\n",
    }
    entries = spark.createDataFrame([("S", 0, 17, "http://mirror.example.net/1/17/17.txt"),
                                     ("S", 1, 5, "http://mirror.example.net/0/5/5.txt")],
                                    "shelf string, pos int, book_id long, url string")
    texts = {r["pos"]: (r["text"], r["error"]) for r in attach_texts(entries, files).collect()}
    assert texts == {0: ("body line", None), 1: (None, "not downloaded")}


def test_fetch_book_files_keeps_failures(spark):
    from shelfwise.sources.fetch import fetch_book_files
    from shelfwise.sources.files import attach_texts

    def fake_opener(url):
        """A stand-in for an HTTP client, made up for the test: one book, one missing file, one timeout."""
        if url.endswith("/17/17.txt"):
            return 200, "utf-8", "Produced by X\nbody\n"
        if url.endswith("/5/5.txt"):
            raise TimeoutError("read timed out")
        return 404, None, None

    entries = spark.createDataFrame([
        ("S", 0, 17, "http://mirror.example.net/1/17/17.txt"),
        ("S", 1, 5, "http://mirror.example.net/0/5/5.txt"),
        ("S", 2, 6, "http://mirror.example.net/0/6/6.txt"),
        ("T", 0, 17, "http://mirror.example.net/1/17/17.txt"),
    ], "shelf string, pos int, book_id long, url string")
    files = fetch_book_files(entries, fake_opener)
    got = {r["url"]: (r["http_status"], r["body"], r["error"]) for r in files.collect()}
    assert len(got) == 3
    assert got["http://mirror.example.net/1/17/17.txt"] == (200, "Produced by X\nbody\n", None)
    assert got["http://mirror.example.net/0/5/5.txt"] == (None, None, "TimeoutError: read timed out")
    assert got["http://mirror.example.net/0/6/6.txt"] == (404, None, "http status 404")
    texts = {(r["shelf"], r["pos"]): (r["text"], r["error"]) for r in attach_texts(entries, files).collect()}
    assert texts == {("S", 0): ("body", None), ("S", 1): (None, "TimeoutError: read timed out"),
                     ("S", 2): (None, "http status 404"), ("T", 0): ("body", None)}
