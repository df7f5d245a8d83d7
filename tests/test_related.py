"""Related books against the cosine of all pairs."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from brute import documents, within_groups
from shelfwise.operators import related
from shelfwise.plans.related import related_books_job


def expected(tables):
    books = {(d["shelf"], d["pos"]): d["book_id"] for d in documents(tables)}
    vectors = {key[:2]: {t: s for t, s, _ in v} for key, v in within_groups(documents(tables)).items()}
    lengths = {key: math.sqrt(sum(s * s for s in v.values())) for key, v in vectors.items()}
    shelves = defaultdict(list)
    for key, length in lengths.items():
        if length > 0:
            shelves[key[0]].append(key)
    for shelf, keys in shelves.items():
        for a in keys:
            found = []
            for b in keys:
                if books[a] != books[b]:
                    dot = sum(s * vectors[b].get(t, 0.0) for t, s in vectors[a].items())
                    found.append((-round(dot / (lengths[a] * lengths[b]), 12), b[1]))
            for rank, (score, pos) in enumerate(sorted(f for f in found if f[0] < 0)[:10], 1):
                yield (shelf, a[1], books[a], rank, books[shelf, pos], -score)


@pytest.mark.parametrize("table_set, block", [("odd", 400), ("odd", 3), ("sf0.01", 5)])
def test_related_books_match_all_pairs(spark, data_root, monkeypatch, table_set, block):
    monkeypatch.setattr(related, "BLOCK_DOCS", block)
    monkeypatch.setattr(related, "STEP", 7)
    tables = f"{data_root}/{table_set}"
    got = {(r.shelf, r.pos, r.rank): r for r in related_books_job(spark, tables).collect()}
    want = list(expected(tables))
    assert len(got) == len(want) > 0
    for shelf, pos, book, rank, other, score in want:
        r = got[shelf, pos, rank]
        assert r.book_id == book and abs(r.similarity - score) < 2e-12 and (r.related_book_id == other or r.similarity != score)
