"""Toxicity scores from FTRL-proximal logistic regression.

Features are the presence of hashed words, word pairs and skip-pairs.  FTRL
keeps a learning rate per coordinate and sets weak weights to exactly zero,
so the model is a short list of (slot, weight) that is cheap to broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import annotate, labelled_sample, sampled_texts, share, written

SLOTS = 1 << 20
WORD = re.compile(r"\w+")


def slots(text: str | None) -> np.ndarray:
    """Feature slots of a text, with repeats: words, neighbours, and words two or three apart."""
    words = WORD.findall(text.lower()) if text else []
    if not words:
        return np.zeros(0, np.uint32)
    h = np.fromiter(map(crc32, map(str.encode, words)), np.uint32, len(words))
    pairs = [(h[:-gap] * np.uint32(0x85EBCA6B) + np.uint32(gap)) ^ h[gap:] * np.uint32(0xC2B2AE35)
             for gap in (1, 2, 3) if len(h) > gap]
    return np.concatenate([h, *pairs]) * np.uint32(0x9E3779B1) >> np.uint32(12)


@dataclass
class ToxicityModel:
    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self):
        """A function from texts to their scores, with the weights laid out by slot."""
        dense = np.zeros(SLOTS, np.float32)
        dense[self.slots] = self.weights

        def score(texts):
            out = np.empty(len(texts))
            for i, text in enumerate(texts):
                at = slots(text)
                out[i] = dense[np.unique(at[dense[at] != 0])].sum(dtype=float) + self.bias
            return [1 / (1 + np.exp(-np.clip(out, -30, 30)))]
        return score


def fit(rows: Callable[[int], Iterable[tuple[np.ndarray, int]]], counts: dict[int, int], passes: int = 4,
        alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0, l2: float = 1.0) -> ToxicityModel:
    """Run FTRL-proximal over (distinct slots, label) rows; the last coordinate is an unpenalised bias.

    ``rows(k)`` gives the rows of pass ``k`` one after another, so they never need
    to be in memory together.  ``counts`` has the number of rows with each
    label; both labels weigh the same in total.
    """
    balance = {y: sum(counts.values()) / (2 * n) for y, n in counts.items()}
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)
    penalty = np.full(SLOTS + 1, l1)
    penalty[SLOTS] = 0.0

    def weights(at):
        return np.where(np.abs(z[at]) <= penalty[at], 0.0,
                        (np.sign(z[at]) * penalty[at] - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for k in range(passes):
        for found, label in rows(k):
            at = np.append(found, SLOTS)
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label) * balance[label]
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weights(np.arange(SLOTS + 1))
    kept = np.flatnonzero(w[:SLOTS])
    return ToxicityModel(kept.astype(np.uint32), w[kept].astype(np.float32), float(w[SLOTS]))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
          per_class: int = 4000) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled documents of either class.

    Their distinct feature slots are written once.  Each pass streams them
    through the driver in an order of its own, one partition at a time, so long
    texts take no more memory there than short ones.
    """
    sample = sampled_texts(docs, labelled_sample(labels, doc_id, label, per_class), doc_id, text)
    found = written(annotate(sample.select(doc_id, F.col(label).cast("int").alias("label"), text), text,
                             lambda: lambda texts: [[np.unique(slots(t)).tobytes() for t in texts]], "at binary"), "features")

    def rows(k: int) -> Iterable[tuple[np.ndarray, int]]:
        for row in found.orderBy(F.xxhash64(doc_id, F.lit(k)), "at").select("at", "label").toLocalIterator():
            yield np.frombuffer(row["at"], np.uint32), row["label"]

    return fit(rows, {row["label"]: row["count"] for row in found.groupBy("label").count().collect()})


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``text`` replaced by ``score`` (0 to 1, higher: toxic likelier).

    Null and empty texts get the score of a text without words.
    """
    shared = share(docs.sparkSession, model)
    return annotate(docs, text, lambda: shared().scorer(), "score double")
