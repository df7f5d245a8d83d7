"""Physical plans: no Python in text, link or search plans; partial aggregation; skewed input."""

from __future__ import annotations

import math
import random

import pytest

import brute
from shelfwise.plans import corpus, crawl, scoring

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("make", [
    corpus.catalog_read, corpus.documents, crawl.extract_anchors, crawl.shelf_members, crawl.resolve_urls,
    scoring.tfidf_within_groups, scoring.tfidf_across_groups,
])
def test_no_python_in_text_and_link_plans(spark, data_root, make):
    plan = _final_plan(make(spark, f"{data_root}/sf0.01"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_texts_loaded_once_per_vector_plan(spark, data_root):
    plan = _final_plan(scoring.tfidf_within_groups(spark, f"{data_root}/sf0.01"))
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("explode(split(translate(text") == 1
    assert "partial_count" in final


def test_skewed_shelf(spark):
    # A corpus made up for the test: one shelf holds two thirds of all documents.
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for shelf, n_docs in (("hot", 400), ("a", 3), ("b", 1), ("c", 196)):
        for pos in range(n_docs):
            words = rng.choices(vocabulary, weights=[1 / (i + 1) for i in range(300)], k=rng.randint(0, 60))
            rows.append((shelf, pos, 1000 + pos, " ".join(words) if words or pos % 7 else None))
    docs = spark.createDataFrame(rows, "shelf string, pos int, book_id long, text string")
    got = {(r["shelf"], r["pos"], r["term"]): (r["score"], r["rank"]) for r in scoring.book_vectors(docs).collect()}
    ref = brute.within_groups([dict(shelf=s, pos=p, book_id=b, text=t) for s, p, b, t in rows])
    want = {(k[0], k[1], t): (s, r) for k, vec in ref.items() for t, s, r in vec}
    assert got.keys() == want.keys()
    for key in want:
        assert math.isclose(got[key][0], want[key][0], rel_tol=1e-12, abs_tol=1e-15)
        assert got[key][1] == want[key][1]
