"""Spelling variants: words one edit apart, and the usual form of each.

Words are arranged in a trie by how often they hold the letters of one group after
another.  An edit adds a letter, takes one away or does both, so a search for
the words near another one descends with a surplus and a deficit of one each to
spend, and compares only the words of the leaves it reaches.

The upper part of the trie is a small table that every task gets; each
branch below it is a bucket that is searched in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import compress, count
from operator import ne
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import share, written

#: Letters counted on each level of the trie; the last level counts all others.
GROUPS = ("e", "a", "i", "o", "t", "n", "r", "s", "l", "cd", "mu", "ph", "gb")
#: Counts from here on are one branch, which bounds the branches of a node.
MOST = 8
#: A branch becomes a bucket once it holds at most this share of all words, or this many.
BUCKET_SHARE = 1 / 2000
BUCKET_WORDS = 4000


def words(docs: DataFrame, text: str = "text", letters: str = "a-zÀ-ÿ") -> DataFrame:
    """One row per word of every text, as ``word``: runs of ``letters`` after lowering A-Z.

    Other columns are kept; a null text has no words.
    """
    kept = [c for c in docs.columns if c not in (text, "word")]
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    return docs.select(*kept, F.explode(F.regexp_extract_all(lowered, F.lit(f"[{letters}]+"), F.lit(0))).alias("word"))


def _path() -> Column:
    """A word's way through the trie, one digit per level."""
    size = F.length("word")
    counts = [size - F.length(F.translate("word", group, "")) for group in GROUPS]
    counts.append(F.length(F.translate("word", "".join(GROUPS), "")))
    return F.concat(*[F.least(c, F.lit(MOST)).cast("string") for c in counts])


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced character tells ``a`` from ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next(compress(count(), map(ne, a, b)), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def _steps(digit: int, surplus: int, deficit: int) -> Iterator[tuple[int, int, int]]:
    """Branches open to a word with count ``digit``, and what is left to spend below them."""
    yield digit, surplus, deficit
    if surplus and digit < MOST:
        yield digit + 1, surplus - 1, deficit
    if deficit and digit:
        yield digit - 1, surplus, deficit - 1


def _reached(path: str, nodes: dict[str, bool]) -> Iterator[tuple[str, int, int]]:
    """Buckets that may hold words near one with this path; ``nodes`` tells buckets from inner nodes."""
    open_nodes = [("", 1, 1)]
    while open_nodes:
        node, surplus, deficit = open_nodes.pop()
        if nodes[node]:
            yield node, surplus, deficit
        else:
            for digit, s, d in _steps(int(path[len(node)]), surplus, deficit):
                if node + str(digit) in nodes:
                    open_nodes.append((node + str(digit), s, d))


def _trie(entries: list[tuple[str, str, int]], depth: int) -> dict | list:
    """The trie below ``depth`` of entries (path, word, n); its leaves are lists of entries."""
    if not entries or depth == len(entries[0][0]):
        return entries
    branches: dict[int, list] = {}
    for entry in entries:
        branches.setdefault(int(entry[0][depth]), []).append(entry)
    return {digit: _trie(below, depth + 1) for digit, below in branches.items()}


def _leaves(node: dict | list, digits: list[int], depth: int, surplus: int, deficit: int) -> Iterator[list]:
    """Leaves below ``node`` that a word with these ``digits`` can reach."""
    if isinstance(node, list):
        yield node
        return
    for digit, s, d in _steps(digits[depth], surplus, deficit):
        if digit in node:
            yield from _leaves(node[digit], digits, depth + 1, s, d)


def _near(word: str, leaves: list[list]) -> list[tuple[int, str]]:
    """(-n, word) of the entries one edit from ``word``.  One edit leaves the first or the last half as it was."""
    half = (len(word) - 1) // 2
    head, tail = word[:half], word[len(word) - half:]
    return [(-n, other) for leaf in leaves for _, other, n in leaf
            if (other[:half] == head or other[-half:] == tail) and one_edit(word, other)]


def _search(key: tuple, bucket: pa.Table) -> pa.Table:
    """For every word that reaches one bucket: the near words there, and the most frequent of them.

    Only the bucket's own words reach it with nothing spent.
    """
    rows = list(zip(*(bucket[c].to_pylist() for c in ("path", "word", "n", "surplus", "deficit"))))
    depth = len(key[0].as_py())
    trie = _trie([row[:3] for row in rows if row[3] and row[4]], depth)
    leaves = cache(lambda path, *budget: list(_leaves(trie, list(map(int, path)), depth, *budget)))
    out = []
    for path, word, _, surplus, deficit in rows:
        near = _near(word, leaves(path, surplus, deficit))
        if near:
            n, form = min(near)
            out.append({"word": word, "n_near": len(near), "form": form, "form_n": -n})
    return pa.Table.from_pylist(out, pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())]))


def _upper_nodes(vocabulary: DataFrame) -> dict[str, bool]:
    """The trie's upper nodes by path, and whether each is a bucket.

    An inner node holds more than ``BUCKET_SHARE`` of all words, so a level has
    at most 1 / ``BUCKET_SHARE`` of them, with ``MOST`` + 1 branches each.  This
    bounds the table, however many words there are.
    """
    levels, words_in_all = len(GROUPS) + 1, vocabulary.count()
    most = max(BUCKET_WORDS, int(words_in_all * BUCKET_SHARE))
    sizes = (vocabulary.select("path", F.explode(F.sequence(F.lit(1), F.lit(levels))).alias("depth"))
             .groupBy("depth", F.expr("substring(path, 1, depth)").alias("node")).count()
             .withColumn("bucket", (F.col("count") <= most) | (F.col("depth") == levels)))
    inner = sizes.where("not bucket").select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    below = (sizes.withColumn("parent", F.expr("substring(node, 1, depth - 1)"))
             .join(inner.union(inner.sparkSession.createDataFrame([(1, "")], inner.schema)), ["depth", "parent"], "left_semi"))
    if words_in_all <= most:
        return {"": True}
    return {"": False} | {row.node: row.bucket for row in below.select("node", "bucket").collect()}


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) of the words of (word, n) that have near ones.

    Near words are one edit apart; ``form`` is the most frequent of them, the
    first in code-point order among equal ones.
    """
    vocabulary = vocabulary.select("word", F.col("n").cast("long").alias("n"), _path().alias("path"))
    nodes = share(vocabulary.sparkSession, _upper_nodes(vocabulary))

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = nodes()
        buckets_of = lru_cache(100_000)(lambda path: list(_reached(path, upper)))
        for batch in batches:
            found = [(i, *bucket) for i, path in enumerate(batch["path"].to_pylist()) for bucket in buckets_of(path)]
            rows, buckets, surplus, deficit = map(list, zip(*found)) if found else ([], [], [], [])
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(buckets, pa.string()), pa.array(surplus, pa.int32()), pa.array(deficit, pa.int32())],
                names=["word", "n", "path", "bucket", "surplus", "deficit"])

    reached = vocabulary.mapInArrow(reach, "word string, n long, path string, bucket string, surplus int, deficit int")
    found = reached.groupBy("bucket").applyInArrow(_search, "word string, n_near long, form string, form_n long")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.col1")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the end of each chain of forms, at twice the distance in each round."""
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.toDF("root", "next")
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = written(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def variants(found: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """The words of a table with one ``word`` per row, with their near words and usual forms.

    Words have at least ``min_length`` characters and ``min_count`` occurrences
    (n).  A word's form is its most frequent near word if that is at least
    ``times`` as frequent; root is where following the forms ends.  Counts grow
    along such a chain, so it has no circle.  Null words are left out, and a table
    without words gives no rows.
    """
    counted = written(found.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                      .where(F.col("n") >= min_count), "vocabulary")
    usual = F.col("form_n") >= times * F.col("n")
    rows = written(counted.join(near_words(counted), "word", "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, F.col("form_n")).alias("form_n")), "variants")
    return rows.join(_roots(rows.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
