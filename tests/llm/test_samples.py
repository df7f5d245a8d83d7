"""Label samples and what the classifiers learn from them.  All texts are made up for the tests."""

from __future__ import annotations

import random
from tracemalloc import get_traced_memory, start, stop

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import quality, toxicity
from shelfwise.llm.texts import labelled_sample


def test_sample_holds_the_first_documents_of_every_label_by_hash(spark):
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "rare").otherwise("usual").alias("label"))
    odd = spark.createDataFrame([(None, "usual"), (7, None), (5, "zebra"), (30_001, "single")], "doc_id long, label string")
    found = {}
    for r in labelled_sample(rows.union(odd).union(rows.limit(100)), "doc_id", "label", 40).collect():
        found.setdefault(r.label, set()).add(r.doc_id)
    hashed = rows.select("doc_id", "label", F.xxhash64("doc_id").alias("h")).collect()
    expected = {name: {r.doc_id for r in sorted((r for r in hashed if r.label == name), key=lambda r: r.h)[:40]} for name in ("rare", "usual")}
    assert found == expected | {"single": {30_001}}


def test_quality_tells_texts_apart_by_their_words(spark):
    """Both kinds of text have the same punctuation, casing and word lengths."""
    rng = random.Random(1)
    good, bad = ("river stone cloud maple amber".split(), "prize bonus click cheap offer".split())
    rows = [(i, " ".join(rng.choice((bad, good)[i % 2]) for _ in range(60)), i % 2) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(docs.where("doc_id < 80"), docs.select("doc_id", "quality"))
    scored = quality.score(docs.where("doc_id >= 80"), model).collect()
    assert len(scored) == 40 and all((r.score > 0.5) == (r.quality == 1) for r in scored)


def test_toxicity_learns_from_rows_that_are_never_together_in_memory():
    rng = np.random.default_rng(2)

    def rows(k):
        for i in range(400):
            yield np.unique(np.append(rng.integers(10, toxicity.SLOTS, 100_000, np.uint32), np.uint32(i % 2))), i % 2

    start()
    model = toxicity.fit(rows, {0: 200, 1: 200}, passes=1)
    most = get_traced_memory()[1]
    stop()
    weights = dict(zip(model.slots.tolist(), model.weights.tolist()))
    assert most < 100e6 < 400 * 100_000 * 4
    assert weights[1] > 0 > weights[0]
