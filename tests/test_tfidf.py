"""TF-IDF within and across shelves, against dictionaries in plain Python."""

from __future__ import annotations

import math
from collections import Counter

import pytest

import brute
from conftest import as_dicts
from shelfwise.operators import tfidf as tf
from shelfwise.plans import corpus, scoring

# Documents made up for the test (see the worked example in the docs).
DOCS = [
    ("A", 0, 1, "The cat sat. The cat ran!"),
    ("A", 1, 2, "cat and dog"),
    ("A", 2, 3, "Cat café"),
    ("A", 3, 4, "the and of"),
    ("B", 0, 5, "solo solo word"),
    ("C", 0, 6, None),
]


def test_worked_example(spark):
    docs = spark.createDataFrame(DOCS, "shelf string, pos int, book_id long, text string")
    got = {(r["shelf"], r["pos"], r["term"]): round(r["score"], 6)
           for r in scoring.book_vectors(docs).collect()}
    assert got == {
        ("A", 0, "ran"): 0.173287, ("A", 0, "sat"): 0.173287, ("A", 0, "cat"): 0.0,
        ("A", 1, "dog"): 0.346574, ("A", 1, "cat"): 0.0,
        ("A", 2, "caf"): 0.346574, ("A", 2, "cat"): 0.0,
        ("B", 0, "word"): -0.231049, ("B", 0, "solo"): -0.462098,
    }


def test_tf_sums_to_one(spark):
    docs = spark.createDataFrame(DOCS, "shelf string, pos int, book_id long, text string")
    counts = tf.term_counts(docs, ["shelf", "pos"])
    rows = tf.with_tf(counts, tf.doc_sizes(counts, ["shelf", "pos"]), ["shelf", "pos"]).collect()
    sums = {}
    for r in rows:
        sums[(r["shelf"], r["pos"])] = sums.get((r["shelf"], r["pos"]), 0.0) + r["tf"]
    assert all(math.isclose(v, 1.0) for v in sums.values())


def _close(a: dict, b: dict) -> None:
    assert a.keys() == b.keys()
    for key in a:
        assert math.isclose(a[key][0], b[key][0], rel_tol=1e-12, abs_tol=1e-15), key
        assert a[key][1] == b[key][1], key


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_within_groups_matches_brute_force(spark, data_root, name):
    tables = f"{data_root}/{name}"
    got = {(r["shelf"], r["pos"], r["book_id"], r["term"]): (r["score"], r["rank"])
           for r in scoring.tfidf_within_groups(spark, tables).collect()}
    ref = brute.within_groups(brute.documents(tables))
    want = {(*key, t): (s, rank) for key, vec in ref.items() for t, s, rank in vec}
    _close(got, want)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_across_groups_matches_brute_force(spark, data_root, name):
    tables = f"{data_root}/{name}"
    got = {(r["shelf"], r["term"]): (r["score"], r["rank"]) for r in scoring.tfidf_across_groups(spark, tables).collect()}
    ref = brute.across_groups(brute.documents(tables))
    want = {(shelf, t): (s, rank) for shelf, vec in ref.items() for t, s, rank in vec}
    _close(got, want)


def test_documents_match_brute_force(spark, data_root):
    tables = f"{data_root}/odd"
    got = as_dicts(corpus.documents(spark, tables), sort_by=["shelf", "pos"])
    want = sorted(brute.documents(tables), key=lambda r: (r["shelf"], r["pos"]))
    for r in want:
        del r["shelf_bytes"]
    assert got == want


def test_across_equals_top_terms_of_joined_text(spark, data_root):
    """Each shelf as one document equals whole-corpus TF-IDF over the shelves' joined texts."""
    tables = f"{data_root}/sf0.01"
    joined = scoring.group_text(spark, tables).select("shelf", "text")
    via_text = {(r["shelf"], r["term"]): (r["score"], r["rank"])
                for r in tf.tfidf(joined, ["shelf"], (), k=500).collect()}
    direct = {(r["shelf"], r["term"]): (r["score"], r["rank"]) for r in scoring.tfidf_across_groups(spark, tables).collect()}
    _close(direct, via_text)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_whole_corpus_scores_match_brute_force(spark, data_root, name):
    tables = f"{data_root}/{name}"
    docs = {(d["shelf"], d["pos"]): brute.terms(d["text"]) for d in brute.documents(tables)}
    counts = {key: Counter(ts) for key, ts in docs.items()}
    df = Counter(t for c in counts.values() for t in c)

    def rows(query, *columns):
        return {tuple(r[c] for c in columns): r for r in query(spark, tables).collect()}

    frequencies = rows(scoring.term_frequency, "shelf", "pos", "term")
    assert {k: (r.n, r.n_terms) for k, r in frequencies.items()} == {
        (*key, t): (n, len(docs[key])) for key, c in counts.items() for t, n in c.items()}
    assert all(math.isclose(r.tf, r.n / r.n_terms) for r in frequencies.values())
    assert {k[0]: r.df for k, r in rows(scoring.doc_frequency, "term").items()} == df
    idf = {t: math.log(len(docs) / (1 + n)) for t, n in df.items()}
    got = rows(scoring.idf, "term")
    assert {k[0]: (r.df, r.n_docs) for k, r in got.items()} == {t: (n, len(docs)) for t, n in df.items()}
    assert all(math.isclose(r.idf, idf[t], abs_tol=1e-12) for (t,), r in got.items())
    weights = rows(scoring.tfidf_weights, "shelf", "pos", "term")
    assert weights.keys() == frequencies.keys()
    assert all(math.isclose(r.score, frequencies[k].tf * idf[k[2]], abs_tol=1e-12) for k, r in weights.items())
    best = {(*key, rank): (t, s) for key, v in brute.tfidf(docs).items() for t, s, rank in v}
    top = rows(scoring.tfidf_top_terms, "shelf", "pos", "rank")
    assert top.keys() == best.keys()
    assert all(math.isclose(r.score, best[k][1], abs_tol=1e-12) for k, r in top.items())
