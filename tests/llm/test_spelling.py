"""Spelling variants against comparing all words.  All words are made up."""

from __future__ import annotations

from collections import Counter

import pytest

from shelfwise.llm import spelling


def distance_is_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    near = {w: [v for v in counts if distance_is_one(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        yield w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))


@pytest.mark.parametrize("bucket_words", [4000, 20, 1])
def test_variants_match_all_pairs(spark, rng, monkeypatch, bucket_words):
    monkeypatch.setattr(spelling, "BUCKET_WORDS", bucket_words)
    counts = Counter()
    for _ in range(60):
        word, n = "".join(rng.choice("aeinrstééßx") for _ in range(rng.randint(1, 9))), rng.choice([700, 90, 6])
        for _ in range(6):
            counts[word] += n
            at, n = rng.randrange(len(word) + 1), max(1, n // rng.choice([2, 5, 6]))
            word = word[:at] + rng.choice(["", "e", "ß"]) + word[at + rng.randint(0, 1):] or "a"
    counts |= {"aaaaaaaaaaaa": 9, "aaaaaaaaaaaaa": 50, "aaaaaaaaaaaaaa": 250}
    rows = spark.createDataFrame(list(counts.items()), "word string, n int").selectExpr("explode(array_repeat(word, n)) as word")
    got = spelling.variants(rows, min_length=1, min_count=2)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected({w: n for w, n in counts.items() if n > 1}), key=str)


def test_words_of_odd_texts(spark):
    schema = "doc_id long, text string, word string"
    docs = spark.createDataFrame([(1, "Don't ÉTÉ été2x", "w"), (2, None, "w"), (3, "", "w"), (4, "123 日本", "w")], schema)
    assert [tuple(r) for r in spelling.words(docs).collect()] == [(1, w) for w in ("don", "t", "ÉtÉ", "été", "x")]
    assert spelling.variants(spelling.words(docs)).count() == spelling.variants(spelling.words(docs.limit(0))).count() == 0
