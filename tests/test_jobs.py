"""Jobs that write: vector round trips, placements giving equal scores, incremental refresh."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import corpus, refresh, scoring


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


VEC = ["shelf", "pos", "book_id", "term", "score", "rank"]


def test_refresh_recomputes_only_changed_shelves(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    store = f"{scratch}/store"
    docs = corpus.documents(spark, tables).cache()
    first = refresh.refresh_book_vectors(spark, docs, store)
    assert _rows(first, VEC) == _rows(scoring.book_vectors(docs), VEC)
    shelves = sorted(r["shelf"] for r in docs.select("shelf").distinct().collect())
    changed_shelf = shelves[0]
    # Texts edited for the test: one shelf's first book gets new words.
    edited = docs.withColumn(
        "text", F.when((F.col("shelf") == changed_shelf) & (F.col("pos") == 0),
                       F.concat_ws(" ", F.col("text"), F.lit("zanzibar quokka quokka"))).otherwise(F.col("text")))
    buckets_before = refresh.last_commit(spark, store)["buckets"]
    second = refresh.refresh_book_vectors(spark, edited, store)
    assert _rows(second, VEC) == _rows(scoring.book_vectors(edited), VEC)
    buckets_after = refresh.last_commit(spark, store)["buckets"]
    moved = {b for b in buckets_after if buckets_after[b] != buckets_before.get(b)}
    touched = docs.select(refresh.shelf_bucket(refresh.DEFAULT_BUCKETS).alias("b")).filter(
        F.col("shelf") == changed_shelf).distinct().collect()
    assert moved == {r["b"] for r in touched}
    before = {r for r in _rows(first, VEC) if r[0] != changed_shelf}
    after = {r for r in _rows(second, VEC) if r[0] != changed_shelf}
    assert before == after
    assert refresh.last_commit(spark, store)["version"] == 1
    # A run with nothing changed keeps every row.
    third = refresh.refresh_book_vectors(spark, edited, store)
    assert _rows(third, VEC) == _rows(second, VEC)
