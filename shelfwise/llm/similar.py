"""Near-duplicate documents: a Jaccard join on word shingles, and its groups.

Texts with equal shingle sets form a class, and only classes are compared.
Two sets can reach the threshold only if they share one of their first tokens
under every global order of the tokens.  One order, from rare to frequent,
makes the candidate pairs.  Before any text is fetched, a bitmap with the parity
of the tokens in each hashed cell bounds the difference of two sets from below,
which leaves out most pairs that differ too much.  The others must share one of
their first tokens under every further order as well, and are then compared in
full.  None of these filters can lose a link.

Groups of near copies would make pairs by the square of their size.  So the
classes that share a first token are first compared with one of them alone, the
one with the fewest rarer tokens.  Most of a group is connected by that; pairs
are made only between classes that are still unconnected, which loses no link
that joins two groups.  The rarer tokens before the first common one cannot be
common, so they bound the similarity of a pair: a small set with many of them meets no
other, and the rest meet only sets of a size within reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelfwise.llm.components import components
from shelfwise.llm.texts import annotate, written

SHINGLE = 5
#: Further global orders, each by a hash of its own.
ORDERS = 3
#: Sets whose sizes differ by at most this factor are in one band.
BAND = 1.05
SKETCH_CELLS = 1 << 22
FILTER_BITS = 1 << 24
KNOWN_TOKENS = 1 << 22
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]

def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles of a text.

    A-Z count as a-z, words are runs without ASCII white space.  A text of
    fewer words is one shingle; one without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < SHINGLE:
        return np.array([xxh3_64_intdigest(b" ".join(words))], np.uint64)
    h = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(h) - SHINGLE + 1
    out = h[:n] * MIX[0]
    for k in range(1, SHINGLE):
        out = (out ^ (out >> np.uint64(29))) * MIX[k] + h[k:n + k]
    return np.unique(out ^ (out >> np.uint64(32)))


def parities(tokens: np.ndarray) -> bytes:
    """A bitmap of two to four cells per token: whether a cell has an odd number of them."""
    cells = 8 << max(0, (len(tokens) - 1).bit_length() - 2)
    mixed = (tokens * MIX[1] >> np.uint64(32)).astype(np.int64) & (cells - 1)
    return np.packbits((np.bincount(mixed, minlength=cells) & 1).astype(np.uint8)).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """The least number of tokens that are in one of two sets only, from their bitmaps.

    A cell whose parity differs holds at least one.  The larger bitmap is folded to the size of the other.
    """
    if len(a) < len(b):
        a, b = b, a
    x, size = int.from_bytes(a), 8 * len(a)
    while size > 8 * len(b):
        size //= 2
        x = x >> size ^ x & (1 << size) - 1
    return (x ^ int.from_bytes(b)).bit_count()


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    return int((b[np.minimum(at, len(b) - 1)] == a).sum()) if len(b) else 0


def first_tokens(tokens: np.ndarray, frequency: np.ndarray, percent: int) -> np.ndarray:
    """Ranks of the tokens of which every set at least ``percent`` similar holds one, in order.

    A rank is the frequency level of a token above a hash of it.
    """
    keep = len(tokens) - -(-percent * len(tokens) // 100) + 1
    rank = (tokens * MIX[0] ^ (tokens >> np.uint64(31))) * MIX[1] >> np.uint64(8)
    rank |= frequency[tokens & np.uint64(len(frequency) - 1)].astype(np.uint64) << np.uint64(56)
    return np.sort(np.partition(rank, keep - 1)[:keep] if keep < len(rank) else rank)


def leaders(tokens: np.ndarray, percent: int) -> list[np.ndarray]:
    """For each further order, the sorted hashes of the tokens of which every similar set holds one."""
    keep = len(tokens) - -(-percent * len(tokens) // 100) + 1
    hashed = [(tokens ^ tokens >> np.uint64(29)) * MIX[2 + k] for k in range(ORDERS)]
    return [np.sort(np.partition(h, keep - 1)[:keep] if keep < len(h) else h) for h in hashed]


def similar_sets(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets are at least ``percent`` similar."""
    both = overlap(a, b)
    return 100 * both >= percent * (len(a) + len(b) - both)


def _classes(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, np.ndarray]:
    """(doc_id, n_shingles, class, marks, copy) per document, and how frequent the tokens of every sketch cell are.

    Marks are left null where the task has given them for the class already;
    ``copy`` is a hash of the whole text.

    Each task counts its tokens by hashed cell; the counts of all documents
    are summed by slices of the sketch, whose size is fixed.
    """
    def run(batches):
        cells = np.zeros(SKETCH_CELLS, np.uint8)
        seen = set()
        for batch in batches:
            sizes, keys, firsts = [], [], []
            for t in batch.column(1).to_pylist():
                tokens = shingles(t)
                key = xxh3_64_intdigest(tokens.tobytes()) - (1 << 63) if len(tokens) else None
                firsts.append(None)
                if key is not None and key not in seen:
                    seen.add(key)
                    firsts[-1] = parities(tokens)
                    at = tokens & np.uint64(SKETCH_CELLS - 1)
                    cells[at] += cells[at] < 255
                sizes.append(len(tokens))
                keys.append(key)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(firsts, pa.binary()),
                 batch.column(2), pa.nulls(len(keys), pa.int32()), pa.nulls(len(keys), pa.binary())],
                names=["doc_id", "n_shingles", "class", "marks", "copy", "slice", "cells"])
        if seen:
            parts = np.split(cells, 64)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(64, pa.int64()), pa.nulls(64, pa.int64()), pa.nulls(64, pa.int64()), pa.nulls(64, pa.binary()),
                 pa.nulls(64, pa.int64()), pa.array(range(64), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
                names=["doc_id", "n_shingles", "class", "marks", "copy", "slice", "cells"])

    def total(group: pa.Table) -> pa.Table:
        summed = np.zeros(SKETCH_CELLS // 64, np.uint64)
        for part in group.column("cells"):
            summed += np.frombuffer(part.as_py(), np.uint8)
        levels = (4 * np.log2(summed + 1)).astype(np.uint8)
        return pa.table({"slice": group.column("slice")[:1], "levels": pa.array([levels.tobytes()], pa.binary())})

    found = written(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("copy")).mapInArrow(
        run, "doc_id long, n_shingles long, class long, marks binary, copy long, slice int, cells binary"), "classes")
    levels = (found.where("slice is not null").select("slice", "cells").groupBy("slice")
              .applyInArrow(total, "slice int, levels binary").orderBy("slice").collect())
    frequency = np.frombuffer(b"".join(r["levels"] for r in levels), np.uint8) if levels else np.zeros(SKETCH_CELLS, np.uint8)
    return found.where("slice is null").drop("slice", "cells"), frequency


def _shared_tokens(docs: DataFrame, text: str, frequency: np.ndarray, percent: int) -> DataFrame:
    """First tokens that two classes or more share: (token, class, n, place, head).

    ``place`` counts the rarer tokens of the class.  ``head`` is the class with
    the fewest of them, and of those the largest: of texts around one common
    passage, the one most like all the others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequency)

    def run(batches):
        seen = set()
        for batch in batches:
            firsts, keys, sizes = [], [], []
            for t in batch.column(0).to_pylist():
                tokens = shingles(t)
                key = xxh3_64_intdigest(tokens.tobytes()) - (1 << 63) if len(tokens) else None
                if key is not None and key not in seen:
                    seen.add(key)
                    firsts.append(first_tokens(tokens, shared.value, percent))
                    keys.append(key)
                    sizes.append(len(tokens))
            if keys:
                times = [len(f) for f in firsts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(firsts).view(np.int64)), pa.array(np.repeat(np.array(keys, np.int64), times)),
                     pa.array(np.repeat(np.array(sizes, np.int32), times)),
                     pa.array(np.concatenate([np.arange(k, dtype=np.int32) for k in times]))], names=["token", "class", "n", "place"])

    rows = docs.select(text).mapInArrow(run, "token long, class long, n int, place int")
    order = "struct(place, -n as size, class)"
    return written(rows.withColumn("head", F.expr(f"min({order}) over (partition by token)"))
                   .withColumn("last", F.expr(f"max({order}) over (partition by token)"))
                   .where("head < last").drop("last").distinct(), "shared-tokens")


def _reachable(a: str, size_a: str, b: str, size_b: str, percent: int) -> str:
    """Whether two sets whose first common token has ``a`` and ``b`` rarer ones before it can be similar enough."""
    return f"{100 + percent} * least({size_a} - {a}, {size_b} - {b}) >= {percent} * ({size_a} + {size_b})"


def _likely(pairs: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose parities do not show that they differ too much."""
    marked = firsts.select("class", "marks", "n_shingles")

    def run(batches):
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("ma", "mb", "na", "nb"))
            keep = [(100 + percent) * least_difference(a, b) <= (100 - percent) * (n + m) for a, b, n, m in zip(*columns)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return written(pairs.join(marked.toDF("a", "ma", "na"), "a").join(marked.toDF("b", "mb", "nb"), "b")
                   .select("a", "b", "ma", "mb", "na", "nb").mapInArrow(run, "a long, b long"), "likely-pairs")


def _texts(docs: DataFrame, text: str, classes: DataFrame) -> DataFrame:
    """(class, text) of the given classes (class, copy), one text each.

    A bitmap of fixed size keeps most other texts out of the shuffle; the join decides.
    """
    words = (classes.select((F.col("copy").bitwiseAND(FILTER_BITS - 1)).alias("bit"))
             .groupBy((F.col("bit") / 64).cast("int").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")).toArrow())
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches):
        seen = set()
        for batch in batches:
            copies = batch.column("copy").to_numpy()
            bits = copies & (FILTER_BITS - 1)
            keep = []
            for i in np.flatnonzero(shared.value[bits >> 6] >> (bits & 63) & 1):
                if copies[i] not in seen:
                    seen.add(copies[i])
                    keep.append(i)
            if keep:
                yield batch.take(pa.array(keep, pa.int64()))

    found = docs.select(F.xxhash64(text).alias("copy"), F.col(text).alias("text")).mapInArrow(run, "copy long, text string")
    return written(found.join(classes, "copy").groupBy("class").agg(F.first("text").alias("text")), "compared-texts")


def _verified(pairs: DataFrame, firsts: DataFrame, docs: DataFrame, text: str, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose texts are at least ``percent`` similar."""
    if pairs.isEmpty():
        return pairs
    compared = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    texts = _texts(docs, text, firsts.select("class", "copy").join(compared, "class"))
    left, right = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")

    def make():
        known, size = {}, 0

        def sets(key, value):
            nonlocal size
            if key not in known:
                if size > KNOWN_TOKENS:
                    known.clear()
                    size = 0
                tokens = shingles(value)
                known[key] = tokens, leaders(tokens, percent)
                size += 2 * len(tokens)
            return known[key]

        def run(batches):
            for batch in batches:
                keep = []
                for a, b, x, y in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "text_a", "text_b"))):
                    (left, heads), (right, others) = sets(a, x), sets(b, y)
                    keep.append(all(map(overlap, heads, others)) and similar_sets(left, right, percent))
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
        return run

    return written(pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b")
                   .mapInArrow(make(), "a long, b long"), "links")


def groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) per document.

    Two documents link if 100 * intersection >= ``percent`` * union of their
    shingles; component_id is the smallest id that links reach.  Null and
    empty texts have no shingles and stand alone; documents with a null id
    take part, and their group is named by the smallest other id.
    """
    members, frequency = _classes(docs, doc_id, text)
    tokens = _shared_tokens(docs, text, frequency, percent)
    firsts = members.where("marks is not null").groupBy("class").agg(
        F.min("marks").alias("marks"), F.min("copy").alias("copy"), F.min("n_shingles").alias("n_shingles"))
    stars = (tokens.where("class <> head.class").where(_reachable("place", "n", "head.place", "-head.size", percent))
             .select(F.col("head.class").alias("a"), F.col("class").alias("b")))
    stars = written(stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "first-pairs")
    links = _verified(_likely(stars, firsts, percent), firsts, docs, text, percent)
    group = components(links)

    grouped = tokens.join(group, "class", "left").withColumn("component", F.coalesce("component", "class"))
    still_open = grouped.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    # Two classes with the same token before this one met there already.
    left = written(grouped.join(still_open.select("token"), "token")
                   .withColumn("before", F.expr("lag(token) over (partition by class order by token)")), "open-tokens")
    # The smaller set of a pair reaches sizes up to a limit, which is below its own if it has many rarer tokens.
    limit = (F.lit((100 + percent) / percent) * (F.col("n") - F.col("place")) - F.col("n")) * (1 + 1e-9)
    band, last = F.floor(F.log("n") / np.log(BAND)), F.floor(F.log(limit) / np.log(BAND))
    x = left.where(limit >= F.col("n")).withColumn("band", F.explode(F.sequence(band, last))).alias("x")
    y = left.withColumn("band", band).alias("y")
    rest = (x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.band") == F.col("y.band"))
                   & (F.struct("x.n", "x.class") < F.struct("y.n", "y.class"))
                   & (F.col("x.component") != F.col("y.component")) & F.expr("not coalesce(x.before = y.before, false)")
                   & F.expr(_reachable("x.place", "x.n", "y.place", "y.n", percent)))
            .select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b")).distinct())
    rest = rest.join(stars, ["a", "b"], "left_anti")
    more = _verified(_likely(rest, firsts, percent), firsts, docs, text, percent)
    if not more.isEmpty():
        group = components(links.union(more))

    named = members.drop("marks", "copy").join(group, "class", "left").withColumn("component", F.coalesce("component", "class"))
    names = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """``docs`` with one document of every group: the one with the smallest id.

    Rows equal in id and text count as one document.  Rows without an id stay,
    as nothing tells them apart.
    """
    found = groups(docs, doc_id, text, percent)
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    named = (docs.where(F.col(doc_id).isNotNull()).join(first, doc_id, "left_semi")
             .withColumn("_hash", F.xxhash64(text)).dropDuplicates([doc_id, "_hash"]).drop("_hash"))
    return named.select(docs.columns).union(docs.where(F.col(doc_id).isNull()))
