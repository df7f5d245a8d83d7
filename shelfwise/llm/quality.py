"""Quality scores by nearest-neighbour voting in a latent-semantic space.

Terms are the words of a text and its runs of three character shapes (letters
by case, digits, spaces, single punctuation marks).  Words tell what a text is
about; shapes tell running prose from shouting, symbol noise, tables and link
lists in any language.  Their weighted counts are projected on the leading
singular vectors of a labelled sample.  The labelled vectors are broadcast;
every document is compared with all of them, block by block, and the closest
ones vote with their cosine.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from shelfwise.llm.texts import annotate, labelled_sample, sampled_texts, share, written

#: Slots of hashed shape trigrams, and of hashed words after them.
SHAPES, WORDS = 1 << 10, 1 << 12
SLOTS = SHAPES + WORDS
WORD = re.compile(r"\w+")
BLOCK = 512
CHUNK = 1 << 20


_tables: dict[str, np.ndarray] = {}


def _shapes() -> np.ndarray:
    """Shape code (0 to 127) of every code point; made once in each task."""
    def shape(i: int) -> int:
        c = chr(i)
        if c.isalpha():
            return 65 if c.isupper() else 97
        if c.isdigit():
            return 48
        if c == "\n":
            return 10
        return 32 if c.isspace() else i if i < 128 else 1
    if "shapes" not in _tables:
        _tables["shapes"] = np.fromiter(map(shape, range(0x110000)), np.uint32, 0x110000)
    return _tables["shapes"]


def term_counts(text: str | None) -> np.ndarray:
    """How often each term slot occurs in a text: shape trigrams first, then words in lower case."""
    out = np.zeros(SLOTS, np.float32)
    for start in range(0, len(text or ""), CHUNK):
        codes = _shapes()[np.frombuffer(text[max(0, start - 2):start + CHUNK].encode("utf-32-le", "surrogatepass"), np.uint32)]
        if len(codes) > 2:
            grams = (codes[:-2] << np.uint32(14)) ^ (codes[1:-1] << np.uint32(7)) ^ codes[2:]
            out[:SHAPES] += np.bincount(grams * np.uint32(0x9E3779B1) >> np.uint32(22), minlength=SHAPES)
    words = WORD.findall(text.lower()) if text else []
    hashed = np.fromiter(map(crc32, map(str.encode, words)), np.uint32, len(words))
    out[SHAPES:] = np.bincount(hashed * np.uint32(0x9E3779B1) >> np.uint32(20), minlength=WORDS)
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Rows of weighted counts in which shapes and words have the same length."""
    rows = np.log1p(counts) * idf
    return np.hstack([_unit(rows[:, :SHAPES]), _unit(rows[:, SHAPES:])])


def _leading_axes(rows: np.ndarray, dimensions: int, rounds: int = 12) -> np.ndarray:
    """The leading right singular vectors of ``rows``, by repeated products with a few more vectors than needed."""
    axes = np.random.default_rng(7).standard_normal((rows.shape[1], dimensions + 16)).astype(np.float32)
    for _ in range(rounds):
        axes = np.linalg.qr(rows.T @ (rows @ axes))[0]
    turned = np.linalg.svd(rows @ axes, full_matrices=False)[2]
    return (axes @ turned.T)[:, :dimensions].astype(np.float32)


@dataclass
class QualityModel:
    idf: np.ndarray
    axes: np.ndarray  # slot x latent dimension
    vectors: np.ndarray  # labelled document x latent dimension
    labels: np.ndarray
    neighbours: int
    empty: float  # score of a text that has no terms

    def latent(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_weighted(counts, self.idf) @ self.axes)

    def score(self, texts: list[str | None]) -> list[np.ndarray]:
        out = np.full(len(texts), self.empty)
        for start in range(0, len(texts) if len(self.labels) else 0, BLOCK):
            counts = np.stack([term_counts(t) for t in texts[start:start + BLOCK]])
            near = self.latent(counts) @ self.vectors.T
            k = min(self.neighbours, near.shape[1])
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(near, best, 1), 1e-6).astype(float)
            voted = (weight * self.labels[best]).sum(1) / weight.sum(1)
            out[start:start + BLOCK] = np.where(counts.any(1), voted, self.empty)
        return [np.clip(out, 0.0, 1.0)]


def fit(counts: np.ndarray, labels: np.ndarray, dimensions: int = 32, neighbours: int = 15) -> QualityModel:
    """Fit from rows of term counts and their labels (0 or 1)."""
    if not len(labels):
        return QualityModel(np.ones(SLOTS, np.float32), np.zeros((SLOTS, 1), np.float32),
                            np.zeros((0, 1), np.float32), labels, neighbours, 0.0)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    axes = _leading_axes(_weighted(counts, idf), dimensions)
    model = QualityModel(idf, axes, np.zeros((0, 1)), labels.astype(float), neighbours, 0.0)
    model.vectors = model.latent(counts).astype(np.float32)
    return model


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
          per_class: int = 1500) -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of either class.

    The driver gets their term counts (10 KB each), never texts.
    """
    sample = sampled_texts(docs, labelled_sample(labels, doc_id, label, per_class), doc_id, text)

    def packed(texts):
        return [[np.minimum(term_counts(t), 65535).astype(np.uint16).tobytes() for t in texts]]

    got = written(annotate(sample, text, lambda: packed, "terms binary"), "term-counts").orderBy(doc_id).collect()
    counts = np.array([np.frombuffer(r.terms, np.uint16) for r in got], np.float32).reshape(-1, SLOTS)
    return fit(counts, np.array([int(r[label]) for r in got]))


def score(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``text`` replaced by ``score`` (0 to 1, higher: good quality likelier).

    Null texts and texts of under three characters that hold no word score 0, as
    does any text under a model without labelled documents.
    """
    shared = share(docs.sparkSession, model)
    return annotate(docs, text, lambda: shared().score, "score double")
