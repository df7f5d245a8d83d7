"""The most alike documents of each group, by the cosine of their term vectors.

Groups are cut into blocks, and each task compares the documents of one block
with those of another of the same group, so a large group is spread over
many tasks.  Within a task the terms that can add most to a document's scores are
summed first; documents that cannot reach its k-th best score even with all
terms that are left are skipped, and only the others are scored in full.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Comparisons run in Python workers; ship this module's functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_DOCS = 400
#: Terms summed between two looks at the bound.
STEP = 25
#: Scores that differ by less may be equal.
CLOSE = 1e-9


def unit_vectors(vectors: DataFrame, doc_cols: Sequence[str]) -> DataFrame:
    """One row per document: its columns, ``terms`` and ``weights`` of its vector scaled to length 1.

    Documents whose vector has length 0 drop out.
    """
    packed = vectors.groupBy(*doc_cols).agg(
        F.sqrt(F.sum(F.col("score") * F.col("score"))).alias("_length"),
        F.sort_array(F.collect_list(F.struct("term", "score"))).alias("_entries"))
    return packed.filter(F.col("_length") > 0).select(
        *doc_cols, F.col("_entries.term").alias("terms"),
        F.transform("_entries", lambda e: e["score"] / F.col("_length")).alias("weights"))


class _Index:
    """Documents by term, with the greatest absolute weight of each term."""

    def __init__(self, terms: list[np.ndarray], weights: list[np.ndarray], n_terms: int) -> None:
        self.terms, self.weights = terms, weights
        flat = np.concatenate(terms)
        order = np.argsort(flat, kind="stable")
        self.docs = np.repeat(np.arange(len(terms)), [len(t) for t in terms])[order]
        self.values = np.concatenate(weights)[order]
        self.starts = np.searchsorted(flat[order], np.arange(n_terms + 1))
        self.greatest = np.zeros(n_terms)
        np.maximum.at(self.greatest, flat, np.abs(np.concatenate(weights)))

    def best(self, terms: np.ndarray, weights: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``k`` best of those ``allowed``, and their exact scores."""
        most = np.abs(weights) * self.greatest[terms]
        order = np.argsort(-most)
        left = np.append(np.cumsum(most[order][::-1])[::-1], 0.0)
        sums = np.zeros(len(self.terms))
        maybe = allowed
        for at in range(0, len(order), STEP):
            for i in order[at:at + STEP]:
                span = slice(self.starts[terms[i]], self.starts[terms[i] + 1])
                sums[self.docs[span]] += weights[i] * self.values[span]
            rest = left[min(at + STEP, len(order))]
            if allowed.sum() > k:
                floor = np.partition(sums[allowed], -k)[-k] - rest
                maybe = allowed & (sums + rest >= floor - CLOSE)
                if maybe.sum() <= 2 * k:
                    break
        found = np.flatnonzero(maybe)
        own = np.zeros(len(self.greatest))
        own[terms] = weights
        return found, np.array([own[self.terms[d]] @ self.weights[d] for d in found])


def _compare(book_col: str, order_col: str, k: int, digits: int):
    def compare(key: tuple, seekers: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        columns = [order_col, book_col, f"related_{order_col}", f"related_{book_col}", "similarity"]
        rows = []
        if len(seekers) and len(others):
            names, codes = np.unique(np.concatenate([*seekers["terms"], *others["terms"]]).astype(str), return_inverse=True)
            split = np.split(codes, np.cumsum([len(t) for t in [*seekers["terms"], *others["terms"]]])[:-1])
            index = _Index(split[len(seekers):], [np.asarray(w) for w in others["weights"]], len(names))
            places, books = others[order_col].to_numpy(), others[book_col].to_numpy()
            for place, book, terms, weights in zip(seekers[order_col], seekers[book_col], split, seekers["weights"]):
                found, scores = index.best(terms, np.asarray(weights), books != book, k)
                scores = np.round(scores, digits)
                for i in np.lexsort((places[found], -scores))[:k]:
                    if scores[i] > 0:
                        rows.append((place, book, places[found[i]], books[found[i]], scores[i]))
        return pd.DataFrame(rows, columns=columns).assign(group=key[0])

    return compare


def most_alike(vectors: DataFrame, group_col: str, order_col: str, book_col: str, k: int = 10, digits: int = 12) -> DataFrame:
    """For each document, the ``k`` others of its group with the greatest cosine above 0.

    ``vectors`` has one row per document and term with its ``score``; a document is
    a (group, order) pair, and those that share its ``book_col`` are not compared.
    Cosines are rounded to ``digits``, and ties go to the least ``order_col``.
    Adds rank, related_<order>, related_<book> and similarity.
    """
    docs = unit_vectors(vectors, [group_col, order_col, book_col])
    sizes = vectors.groupBy(group_col).agg(F.ceil(F.count_distinct(order_col) / BLOCK_DOCS).cast("int").alias("_blocks"))
    docs = docs.join(sizes, group_col).withColumn("_block", F.pmod(F.xxhash64(order_col), F.col("_blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    seekers = docs.withColumn("_other", every).groupBy(group_col, "_block", "_other")
    others = docs.toDF(*docs.columns).withColumnRenamed("_block", "_other").withColumn("_block", every).groupBy(group_col, "_block", "_other")
    types = {f.name: f.dataType.simpleString() for f in docs.schema}
    o, b = types[order_col], types[book_col]
    found = seekers.cogroup(others).applyInPandas(
        _compare(book_col, order_col, k, digits),
        f"{order_col} {o}, {book_col} {b}, related_{order_col} {o}, related_{book_col} {b}, similarity double, group {types[group_col]}")
    best = Window.partitionBy("group", order_col).orderBy(F.col("similarity").desc(), f"related_{order_col}")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        F.col("group").alias(group_col), order_col, book_col, "rank", f"related_{order_col}", f"related_{book_col}", "similarity")
