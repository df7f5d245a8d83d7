"""Language identification with string kernels.

A text is the set of its letter n-grams of every length from 1 to 4 (a
blended spectrum, presence only), hashed to a fixed number of slots.  The
kernel of two texts is the size of the shared set over the geometric mean of
their sizes.  Kernel ridge regression, one language against the rest, is
solved in the Nystrom feature space of a few landmark texts, so scoring is a
product of a batch of presence rows with the landmark rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from shelfwise.llm.texts import annotate, labelled_sample, sampled_texts, share, written

SLOTS = 1 << 14
LONGEST_GRAM = 4
BLOCK = 256
CHUNK = 1 << 20


_tables: dict[str, np.ndarray] = {}


def _letter_codes() -> np.ndarray:
    """For every code point, itself if it is a letter, else a space; made once in each task."""
    if "letters" not in _tables:
        _tables["letters"] = np.fromiter((i if chr(i).isalpha() else 32 for i in range(0x110000)), np.uint32, 0x110000)
    return _tables["letters"]


def presence(text: str | None) -> np.ndarray | None:
    """Which n-gram slots a text fills (uint8), or None if it has no letter."""
    if not text:
        return None
    out = np.zeros(SLOTS, np.uint8)
    found = False
    lowered = text.lower()
    for start in range(0, len(lowered), CHUNK):  # very long texts in pieces that overlap by a gram
        part = lowered[max(0, start - LONGEST_GRAM + 1):start + CHUNK]
        codes = _letter_codes()[np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)]
        found = found or bool((codes != 32).any())
        gram = codes.copy()
        for n in range(1, LONGEST_GRAM + 1):
            if n > 1:
                gram = gram[:-1] * np.uint32(0x01000193) ^ codes[n - 1:]
            out[(gram * np.uint32(0x9E3779B1) ^ np.uint32(n * 0x5BD1)) >> np.uint32(18)] = 1
    return out if found else None


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # landmark x slot, presence
    weights: np.ndarray  # landmark x language

    def kernel(self, rows: np.ndarray) -> np.ndarray:
        rows = rows.astype(np.float32)
        shared = rows @ self.landmarks.T.astype(np.float32)
        return shared / np.sqrt(np.outer(rows.sum(1), self.landmarks.sum(1, dtype=np.float32)))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        names, scores = ["und"] * len(texts), [0.0] * len(texts)
        if not self.languages:
            return names, scores
        for start in range(0, len(texts), BLOCK):
            rows = {i: p for i, t in enumerate(texts[start:start + BLOCK], start) if (p := presence(t)) is not None}
            if rows:
                values = self.kernel(np.stack(list(rows.values()))) @ self.weights
                for i, best, value in zip(rows, values.argmax(1), values.max(1)):
                    names[i], scores[i] = self.languages[best], float(min(1.0, max(0.0, value)))
        return names, scores


def fit(rows: np.ndarray, labels: list[str], landmarks: int = 96, ridge: float = 1e-2) -> LanguageModel:
    """Fit from presence rows and their languages; ``landmarks`` is shared evenly by the languages."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((0, SLOTS), np.uint8), np.zeros((0, 0), np.float32))
    of = np.array([languages.index(x) for x in labels])
    each = max(4, landmarks // len(languages))
    marks = np.concatenate([np.flatnonzero(of == k)[:each] for k in range(len(languages))])
    model = LanguageModel(languages, rows[marks], np.zeros((len(marks), len(languages)), np.float32))
    values, vectors = np.linalg.eigh(model.kernel(rows[marks]).astype(float))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    features = model.kernel(rows).astype(float) @ root
    target = (of[:, None] == np.arange(len(languages))).astype(float)
    balance = 1 / np.bincount(of)[of][:, None]  # every language weighs the same
    solved = np.linalg.solve(features.T @ (balance * features) + ridge * np.eye(len(marks)) / len(marks),
                             features.T @ (balance * target))
    model.weights = (root @ solved).astype(np.float32)
    return model


def train(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
          per_language: int = 400, landmarks: int = 96) -> LanguageModel:
    """Fit on at most ``per_language`` documents of every language in column ``lang``.

    The driver gets their presence sets (2 KB each), never texts.
    """
    sample = sampled_texts(docs, labelled_sample(docs, doc_id, lang, per_language), doc_id, text)

    def make():
        def packed(texts):
            found = (presence(t) for t in texts)
            return [[None if p is None else np.packbits(p).tobytes() for p in found]]
        return packed

    got = written(annotate(sample, text, make, "bits binary").where("bits is not null"), "presence").orderBy(doc_id).collect()
    rows = np.array([np.unpackbits(np.frombuffer(r.bits, np.uint8)) for r in got], np.uint8).reshape(-1, SLOTS)
    return fit(rows, [r[lang] for r in got], landmarks)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``text`` replaced by ``lang_pred`` and ``score`` (0 to 1).

    A null or empty text, one without letters, and any text under a model
    without languages get ``und`` and score 0.
    """
    shared = share(docs.sparkSession, model)
    return annotate(docs, text, lambda: shared().predict, "lang_pred string, score double")
