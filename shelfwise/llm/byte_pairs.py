"""Byte-pair encoding by tree reduction, and decoding.

A text is split by a pattern, and each match is encoded on its own.  A long
match is cut in two, both parts are encoded recursively, and the results are
joined: a window of tokens around the seam is encoded anew, and grows on each
side until its outer token and the token beside it stay as they are when the two
are encoded together.  A sequence in which this holds for every pair of
neighbours is the encoding of its bytes: the first merge across a border of two
tokens would also be the first one when only these two are encoded.  So
joining gives the same tokens as merging the whole match at once.
"""

from __future__ import annotations

import os
from array import array
from base64 import b64decode
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import DataFrame

from shelfwise.llm.sequences import PATTERN
from shelfwise.llm.texts import annotate

#: Longest part, in bytes, that is merged without cutting it.
LEAF = 64
#: Encoded matches and token pairs that a task remembers.
REMEMBERED = 200_000


class Vocabulary:
    """Tokens (byte strings) with their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.known: dict[str, list[int]] = {}
        self.stable: dict[tuple[int, int], bool] = {}

    @classmethod
    def read(cls, lines: bytes) -> Vocabulary:
        """From a file with one base64 token and its rank per line."""
        pairs = (line.split() for line in lines.splitlines() if line)
        return cls({b64decode(token): int(rank) for token, rank in pairs})

    def merge(self, part: bytes) -> list[int]:
        """Merge neighbours, lowest rank first and the leftmost of equal ones, until none is left."""
        return self._merge_short(part) if len(part) <= LEAF else self._merge_long(part)

    def _merge_short(self, part: bytes) -> list[int]:
        """Looks at all neighbours for each merge, which is fastest while there are few."""
        rank, none = self.ranks.get, 1 << 62
        pieces = [part[i:i + 1] for i in range(len(part))]
        pairs = [rank(part[i:i + 2], none) for i in range(len(part) - 1)]
        while pairs and (least := min(pairs)) < none:
            i = pairs.index(least)
            pieces[i:i + 2] = [pieces[i] + pieces[i + 1]]
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(pieces[i] + pieces[i + 1], none)
            if i:
                pairs[i - 1] = rank(pieces[i - 1] + pieces[i], none)
        return [self.ranks[p] for p in pieces]

    def _merge_long(self, part: bytes) -> list[int]:
        """Keeps the neighbours in a queue by rank and place."""
        pieces: list[bytes | None] = [part[i:i + 1] for i in range(len(part))]
        after, before = list(range(1, len(part) + 1)), list(range(-1, len(part)))
        queue = [(self.ranks[pair], i, pair) for i in range(len(part) - 1) if (pair := part[i:i + 2]) in self.ranks]
        heapify(queue)
        while queue:
            _, i, pair = heappop(queue)
            j = after[i]
            if pieces[i] is None or j == len(part) or pieces[i] + pieces[j] != pair:
                continue  # one of the two was merged with another neighbour
            pieces[i], pieces[j] = pair, None
            after[i] = after[j]
            before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(part):
                    wider = pieces[k] + pieces[after[k]]
                    if wider in self.ranks:
                        heappush(queue, (self.ranks[wider], k, wider))
        return [self.ranks[p] for p in pieces if p is not None]

    def keeps(self, a: int, b: int) -> bool:
        """Whether tokens ``a`` and ``b`` stay as they are when encoded together."""
        found = self.stable.get((a, b))
        if found is None:
            if len(self.stable) >= REMEMBERED:
                self.stable.clear()
            found = self.stable[a, b] = self.merge(self.tokens[a] + self.tokens[b]) == [a, b]
        return found

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring parts from their own encodings."""
        i = j = 1
        while True:
            i, j = min(i, len(left)), min(j, len(right))
            window = self.merge(b"".join(map(self.tokens.__getitem__, left[-i:] + right[:j])))
            left_done = i == len(left) or self.keeps(left[-i - 1], window[0])
            right_done = j == len(right) or self.keeps(window[-1], right[j])
            if left_done and right_done:
                return left[:-i] + window + right[j:]
            i, j = i if left_done else 2 * i, j if right_done else 2 * j

    def reduce(self, part: bytes) -> list[int]:
        """Encode ``part`` as a tree.  Cuts at powers of two keep repeated characters aligned."""
        if len(part) <= LEAF:
            return self.merge(part)
        middle = 1 << (len(part) - 1).bit_length() - 1
        return self.join(self.reduce(part[:middle]), self.reduce(part[middle:]))

    def encode(self, text: str) -> array:
        """Token ids of a text; a match that is a token itself is never merged."""
        ids, known = array("I"), self.known
        for match in self.split(text):
            found = known.get(match)
            if found is None:
                part = match.encode()
                found = [self.ranks[part]] if part in self.ranks else self.reduce(part)
                if len(part) <= LEAF:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[match] = found
            ids.extend(found)
        return ids

    def decode(self, ids: array) -> bytes:
        """The bytes of token ids, concatenated level by level up a tree."""
        parts = [self.tokens[i] for i in ids]
        while len(parts) > 1:
            parts = [b"".join(parts[i:i + LEAF]) for i in range(0, len(parts), LEAF)]
        return parts[0] if parts else b""


def ranks_file(tokenizer_dir: str | None = None, file: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A rank file of ``tokenizer_dir``, which defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file), "rb") as f:
        return f.read()


def encode(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``ids``: its token ids as little-endian unsigned 32-bit integers.

    A null or empty text has no ids.  Repeated rows are encoded each; a column
    that is already named ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make():
        encoded = Vocabulary.read(shared.value).encode
        return lambda texts: [[encoded(t or "").tobytes() for t in texts]]

    return annotate(docs, text, make, "ids binary")


def decode(rows: DataFrame, ranks: bytes, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes of the token ids in ``ids`` (null: no bytes)."""
    shared = rows.sparkSession.sparkContext.broadcast(ranks)

    def make():
        decoded = Vocabulary.read(shared.value).decode
        return lambda rows: [[decoded(array("I", r or b"")) for r in rows]]

    return annotate(rows, ids, make, "decoded binary", keep_text=True)
