"""Manifests against a plain recursive hash tree.  All rows are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest

from shelfwise.llm import manifest

SCHEMA = "doc_id long, source string, text string, received string, proof string, tree string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def grown(digests):
    """Root of ``digests`` in runs of three, and each one's path: (before, after) from the bottom up."""
    if len(digests) == 1:
        return digests[0], [[]]
    runs = [digests[i:i + 3] for i in range(0, len(digests), 3)]
    root, above = grown([h(*run) for run in runs])
    return root, [[("".join(run[:k]), "".join(run[k + 1:])), *path] for run, path in zip(runs, above) for k in range(len(run))]


def leaf(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources}
    grown_trees = {s: grown([leaf(*r[:3]) for r in trees[s]]) for s in sources}
    root, upper = grown([grown_trees[s][0] for s in sources])
    for s, above in zip(sources, upper):
        for row, path in zip(trees[s], grown_trees[s][1]):
            found = leaf(row[0], row[1], row[3])
            for before, after in path + above:
                found = h(before, found, after)
            yield (row[0], leaf(*row[:3]), grown_trees[s][0], root, h(*[b + a for b, a in path + above]), found, found == root)


@pytest.mark.parametrize("span", [1, 2, 8])
def test_roots_and_proofs(spark, monkeypatch, span):
    monkeypatch.setattr(manifest, "SPAN", span)
    sources = ["big"] * 100 + ["ünï"] * 9 + [None] * 4 + ["", "one", "=", "z"]
    rows = [(i, s, None if i % 9 == 0 else f"täxt {i}", None if i % 9 == 0 else f"täxt {i}" + "!" * (i % 7 == 0), "p", "t")
            for i, s in enumerate(sources)]
    for part in (rows, rows[:1], rows[:3], rows[-4:]):
        table = spark.createDataFrame(part, SCHEMA).repartition(5)
        got = manifest.audit(table, ["doc_id", "source", "text"], {"text": "received"}, "source", ["doc_id"])
        assert sorted(map(tuple, got.collect())) == sorted(expected(part))


def test_repeated_rows_and_an_empty_table(spark):
    rows = [(1, "a", "x", "x", "p", "t")] * 4 + [(None, "a", None, None, "p", "t")]
    for part in (rows, []):
        got = manifest.audit(spark.createDataFrame(part, SCHEMA), ["doc_id", "text"], {}, "source", ["doc_id"]).collect()
        assert len(got) == len(part) and all(r.verified for r in got) and len({r.root for r in got}) <= 1
