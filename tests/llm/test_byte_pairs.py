"""Byte-pair encoding against the tokenizer library's own, and round trips.  All texts are made up."""

from __future__ import annotations

from array import array

import pytest

from shelfwise.llm import byte_pairs, jobs
from shelfwise.llm.sequences import encoding


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.ranks_file()


def texts(rng):
    yield from ("", "x" * 50_001, "ab" * 9_000, "=" * 9_999, " " * 5_000 + "z", "é" * 3_000, "<|endoftext|>", "a\x1cb\x85c​d")
    for k in range(400):
        text = "".join(rng.choice("aaabxyz  \n\té日本ð😀-=0123") for _ in range(rng.randint(0, 300)))
        yield text.replace(" ", "").replace("\n", "a") if k % 3 else text
        yield "".join(rng.choice("etaoin") for _ in range(rng.randint(60, 500)))


def test_ids_equal_those_of_merging_at_once(ranks, rng):
    vocabulary, expected = byte_pairs.Vocabulary.read(ranks), encoding(ranks).encode_ordinary
    for text in texts(rng):
        ids = vocabulary.encode(text)
        assert list(ids) == expected(text) and vocabulary.decode(ids) == text.encode()


def test_joining_any_two_parts(ranks, rng):
    vocabulary = byte_pairs.Vocabulary.read(ranks)
    for _ in range(300):
        part = "".join(rng.choice("aaeinstt==") for _ in range(rng.randint(2, 90))).encode()
        cut = rng.randrange(1, len(part))
        assert vocabulary.join(vocabulary.merge(part[:cut]), vocabulary.merge(part[cut:])) == vocabulary.merge(part)


def test_a_vocabulary_with_tokens_that_merging_cannot_reach():
    vocabulary = byte_pairs.Vocabulary({b"a": 0, b"b": 1, b"c": 2, b"abc": 3})
    assert list(vocabulary.encode("abc")) == [3] and list(vocabulary.encode("abcb")) == [0, 1, 2, 1]


def test_tables_with_nulls_repeats_and_clashing_columns(spark, ranks):
    schema = "ids string, decoded string, text string, note string"
    rows = [("i", "d", t, "n") for t in (None, "", "One two", "One two")]
    got = byte_pairs.decode(byte_pairs.encode(spark.createDataFrame(rows, schema), ranks), ranks).collect()
    assert [bytes(r.decoded).decode() for r in got] == ["", "", "One two", "One two"] and {r.note for r in got} == {"n"}
    assert len(array("I", bytes(got[2].ids))) == 2
    assert byte_pairs.encode(spark.createDataFrame([], schema), ranks).count() == 0


def test_every_document_is_restored(spark, data_root):
    got = jobs.encoded_documents(spark, f"{data_root}/odd")
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").selectExpr("doc_id", "sha2(coalesce(text, ''), 256) as expected")
    assert got.join(docs, "doc_id").where("expected = decoded_sha256").count() == got.count() == docs.count()
