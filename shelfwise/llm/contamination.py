"""Benchmark passages in documents, with a bounded number of edits.

An item of a benchmark may differ from its copy by a share of its length.
Cut into one piece more than it may have edits, it must keep at least one
piece unchanged, so an exact search for all pieces finds every copy.  Each hit
fixes where the copy would lie.  Taken in twos, some two pieces have one edit at
most, so one of them is unchanged and half of the other stands beside it.  Short
pieces are frequent; this leaves few of their hits.  An edit changes at most
three of the item's trigrams, so places that lack more of them are left out too,
and Myers' bit-parallel edit distance checks the others.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import reduce

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import annotate

#: ASCII characters other than letters and digits become spaces.
EVEN = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256))
GRAM = 3
#: Shorter items, such as one-word answers, occur in texts that never saw the benchmark.
MIN_CHARS = 20


def normal(text: str | None) -> str:
    """Lower case, with ASCII punctuation and white space between words as one space."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(EVEN).split()).decode() if text else ""


def pieces(item: str, error_rate: float) -> list[tuple[int, str]]:
    """(offset, piece) for one piece more than the edits allowed."""
    n = edits(item, error_rate) + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def edits(item: str, error_rate: float) -> int:
    """Edits allowed in an item: a share of its length, and always fewer than its characters."""
    return min(int(len(item) * error_rate), len(item) - 1)


def beside(cuts: list[tuple[int, str]], i: int) -> list[tuple[str, int]]:
    """Halves of the piece that piece ``i`` is paired with, and how far after its start they begin.

    A last piece without a partner has an empty one, which stands everywhere.
    """
    if i ^ 1 == len(cuts):
        return [("", 0)]
    (offset, _), (start, piece) = cuts[i], cuts[i ^ 1]
    half = len(piece) // 2
    return [(piece[:half], start - offset), (piece[half:], start + half - offset)]


def short_items(benchmark: DataFrame, text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """The items that ``find`` leaves out, because texts hold so few characters by chance."""
    return benchmark.where(F.coalesce(F.length(F.trim(F.regexp_replace(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))), F.lit(0)) < min_chars)


def grams(text: str) -> set[str]:
    """The distinct substrings of ``GRAM`` characters."""
    return set(map("".join, zip(*(text[i:] for i in range(GRAM)))))


def best_match(pattern: str, masks: dict[str, int], text: str) -> tuple[int, int]:
    """(distance, end) of the closest substring of ``text``, by Myers' algorithm; the first end on ties."""
    m = len(pattern)
    full, top = (1 << m) - 1, 1 << (m - 1)
    plus, minus, score = full, 0, m
    best = (m, 0)
    for end, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | (full & ~(diagonal | plus)), plus & diagonal
        score += bool(up & top) - bool(down & top)
        up = up << 1 & full  # a match may start anywhere, so the first row costs nothing
        plus, minus = (down << 1 & full) | (full & ~(diagonal | up)), up & diagonal
        if score < best[0]:
            best = (score, end)
    return best


def _matcher(items: list[tuple[int, str]], error_rate: float):
    automaton, wanted = ahocorasick.Automaton(), {}
    masks, known = [], [grams(text) for _, text in items]
    for k, (_, text) in enumerate(items):
        bits: dict[str, int] = {}
        for i, c in enumerate(text):
            bits[c] = bits.get(c, 0) | 1 << i
        masks.append(bits)
        cuts = pieces(text, error_rate)
        for i, (offset, piece) in enumerate(cuts):
            wanted.setdefault(piece, []).append((k, offset, beside(cuts, i)))
    for piece, places in wanted.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()

    def closest(k: int, text: str, starts: list[int]) -> dict | None:
        """The best match of item ``k`` around the places where it may start; the first one on ties."""
        item_id, item = items[k]
        budget, best, at = edits(item, error_rate), None, 0
        starts = sorted(starts)
        while at < len(starts) and not (best and best["distance"] == 0):
            upto = bisect_right(starts, starts[at] + budget)  # places this close share one check
            a = max(0, starts[at] - budget)
            place = text[a:starts[upto - 1] + len(item) + budget]
            at = upto
            if len(known[k] - grams(place)) > GRAM * budget:
                continue
            distance, stop = best_match(item, masks[k], place)
            if not budget and f" {item} " not in f" {text} ":
                return None
            if distance <= budget and (best is None or distance < best["distance"]):
                best = {"item_id": item_id, "distance": distance, "end": a + stop}
        return best

    def matches(raw: str | None) -> list[dict]:
        text, starts = normal(raw), {}
        for end, (size, places) in automaton.iter(text):
            at = end + 1 - size
            for k, offset, halves in places:
                for half, after in halves:
                    if half in text[max(0, at + after - 1):max(0, at + after + len(half) + 1)]:
                        starts.setdefault(k, []).append(at - offset)
                        break
        found = [m for k, at in starts.items() if (m := closest(k, text, at))]
        return sorted(found, key=lambda x: (x["item_id"] is None, x["item_id"]))
    return matches


def _blocks(benchmark: DataFrame, item_id: str, text: str, block_chars: int, min_chars: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select(item_id, text).toLocalIterator():
        item = normal(row[text])
        if len(item) >= max(1, min_chars):
            block.append((row[item_id], item))
            size += len(item)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
         item_text: str = "text", error_rate: float = 0.1, block_chars: int = 5_000_000,
         min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with ``text`` kept and ``matches`` added: (item_id, distance, end) of each item found.

    Texts are compared in lower case with punctuation and white space evened
    out; ``end`` counts code points of that form.  The benchmark is a query
    set: it reaches the executors in blocks of ``block_chars`` code points, one
    search of all documents per block.  Null and empty texts and items match
    nothing; an item may have ``error_rate`` times its length in edits, rounded down.
    One too short for an edit must stand between word borders, and items under
    ``min_chars`` are left out; ``short_items`` lists them.
    """
    spark, found = docs.sparkSession, docs.withColumn("matches", F.expr("array()").cast("array<struct<item_id:bigint,distance:int,end:bigint>>"))
    for block in _blocks(benchmark, item_id, item_text, block_chars, min_chars):
        shared = spark.sparkContext.broadcast(block)

        def make(shared=shared):
            matches = _matcher(shared.value, error_rate)
            return lambda texts: [[matches(t) for t in texts]]

        found = (annotate(found, text, make, "_more array<struct<item_id:bigint,distance:int,end:bigint>>", keep_text=True)
                 .withColumn("matches", F.concat("matches", "_more")).drop("_more"))
    return found
