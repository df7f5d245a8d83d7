"""Secret scan: fixed patterns plus formats learned by grammar inference.

Credentials that the patterns find serve as labelled examples.  Their prefix
tree is folded into a probabilistic automaton by merging states whose
outgoing frequencies are statistically compatible.  Every long token of every
text is then scored by how likely the automaton writes it, against an
automaton learned from ordinary long tokens.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import annotate, labelled_sample, share

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
# Greedy runs of a class: asking for the least length at once finds the same places.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "format")


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every pattern match, in that order."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Long tokens outside the spans already found."""
    out, k = [], 0
    for m in TOKEN.finditer(text):
        while k < len(taken) and taken[k][2] <= m.start():
            k += 1
        if k == len(taken) or taken[k][0] >= m.end():
            out.append(m.span())
    return out


class Automaton:
    """A probabilistic automaton inferred from example strings.

    States of the prefix tree are visited breadth first.  A state is merged
    into an accepted one if, after any common continuation, the shares of
    every next symbol and of ending differ by less than the Hoeffding bound.
    """

    FLOOR = math.log(1e-4)

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self.spread = math.sqrt(0.5 * math.log(2 / alpha))
        self.visits, self.ends, self.next = [0], [0], [{}]
        for word in examples:
            state = 0
            self.visits[0] += 1
            for symbol in word:
                if symbol not in self.next[state]:
                    self.next[state][symbol] = [len(self.next), 0]
                    self.next.append({})
                    self.visits.append(0)
                    self.ends.append(0)
                edge = self.next[state][symbol]
                edge[1] += 1
                state = edge[0]
                self.visits[state] += 1
            self.ends[state] += 1
        accepted = [0]
        while (edge := self._pending(accepted)) is not None:
            state = edge[0]
            match = next((a for a in accepted if self._compatible(a, state)), None)
            if match is None:
                accepted.append(state)
            else:
                edge[0] = match
                self._fold(match, state)

    def _pending(self, accepted: list[int]) -> list[int] | None:
        """The first edge from an accepted state to one that is not."""
        return next((self.next[a][s] for a in accepted for s in sorted(self.next[a])
                     if self.next[a][s][0] not in accepted), None)

    def _compatible(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.visits[a], self.visits[b]
            if not n or not m:
                continue
            bound = self.spread * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for symbol in self.next[a].keys() | self.next[b].keys():
                x, y = self.next[a].get(symbol), self.next[b].get(symbol)
                if abs((x[1] if x else 0) / n - (y[1] if y else 0) / m) > bound:
                    return False
                if x and y:
                    todo.append((x[0], y[0]))
        return True

    def _fold(self, into: int, state: int) -> None:
        todo = [(into, state)]
        while todo:
            into, state = todo.pop()
            self.visits[into] += self.visits[state]
            self.ends[into] += self.ends[state]
            for symbol, (target, count) in self.next[state].items():
                edge = self.next[into].get(symbol)
                if edge is None:
                    self.next[into][symbol] = [target, count]
                else:
                    edge[1] += count
                    if edge[0] != target:
                        todo.append((edge[0], target))

    def likelihood(self, word: str) -> float:
        """Mean log-probability per symbol, the end included."""
        state, total = 0, 0.0
        for symbol in word:
            edge = self.next[state].get(symbol)
            if edge is None or not self.visits[state]:
                total += self.FLOOR
            else:
                total += max(self.FLOOR, math.log(edge[1] / self.visits[state]))
                state = edge[0]
        return total / max(1, len(word))


@dataclass
class FormatModel:
    formats: list[tuple[Automaton, float]]  # each with the least likelihood of its own examples
    plain: Automaton | None
    margin: float = 0.5

    def is_secret(self, word: str) -> bool:
        """Whether some credential format writes ``word`` much likelier than ordinary text does."""
        if self.plain is None or word.isalpha() or word.isdigit():
            return False
        ordinary = self.plain.likelihood(word) + self.margin
        return any((x := a.likelihood(word)) >= least and x > ordinary for a, least in self.formats)


def fit(examples: dict[str, list[str]], plain: list[str]) -> FormatModel:
    """One automaton per kind of credential that has examples, and one for ordinary tokens."""
    formats = []
    for words in (w for _, w in sorted(examples.items()) if w):
        automaton = Automaton(words)
        scores = sorted(map(automaton.likelihood, words))
        formats.append((automaton, scores[len(scores) // 20]))
    return FormatModel(formats, Automaton(plain) if plain else None)


def train(docs: DataFrame, text: str = "text", per_kind: int = 300) -> FormatModel:
    """Learn the formats from at most ``per_kind`` distinct values of every kind that occur in ``docs``."""
    def make():
        seen: set[tuple[str, str]] = set()  # repeats within a task need no shuffle

        def values(texts):
            out = []
            for t in texts:
                spans = base_spans(t) if t else []
                found = [{"kind": KINDS[k], "word": ASSIGN.match(t, a).group(2) if k == 0 else t[a:b]} for a, k, b in spans]
                found += [{"kind": "plain", "word": t[a:b]} for a, b in (candidates(t, spans) if t else [])]
                fresh = {(x["kind"], x["word"]): x for x in found if len(x["word"]) <= 200}
                out.append([x for key, x in fresh.items() if key not in seen])
                if len(seen) > 200_000:
                    seen.clear()
                seen.update(fresh)
            return [out]
        return values

    found = (annotate(docs.select(text), text, make, "found array<struct<kind:string,word:string>>")
             .select(F.explode("found").alias("x")).select("x.kind", "x.word"))
    examples: dict[str, list[str]] = {}
    for row in labelled_sample(found, "word", "kind", per_kind).orderBy("word").collect():
        examples.setdefault(row.kind, []).append(row.word)
    plain = examples.pop("plain", [])
    return fit(examples, plain)


def _scanner(model: FormatModel):
    """A function from a text to its (start, kind number, end) spans; verdicts on tokens are remembered."""
    known: dict[str, bool] = {}

    def spans(text: str | None) -> list[tuple[int, int, int]]:
        found = base_spans(text) if text else []
        for a, b in (candidates(text, found) if text else ()):
            word = text[a:b]
            if word not in known:
                if len(known) > 200_000:
                    known.clear()
                known[word] = model.is_secret(word)
            if known[word]:
                found.append((a, 3, b))
        return sorted(found)

    return spans


def find(docs: DataFrame, model: FormatModel, text: str = "text") -> DataFrame:
    """``docs`` with ``text`` replaced by ``secrets``, an array of (kind, start, end) by start.

    Places count code points, ends are exclusive.  Null and empty texts have none.
    """
    shared = share(docs.sparkSession, model)

    def make():
        spans = _scanner(shared())
        return lambda texts: [[[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans(t)] for t in texts]]

    return annotate(docs, text, make, "secrets array<struct<kind:string,start:bigint,end:bigint>>")


def redact(docs: DataFrame, model: FormatModel, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping spans become one mark."""
    shared = share(docs.sparkSession, model)

    def make():
        spans = _scanner(shared())

        def clean(t):
            parts, at = [], 0
            for a, _, b in spans(t):
                if a >= at:
                    parts += [t[at:a], mark]
                at = max(at, b)
            return "".join([*parts, t[at:]]) if parts else t
        return lambda texts: [[clean(t) for t in texts]]

    return annotate(docs, text, make, f"`{text}` string").select(docs.columns)
