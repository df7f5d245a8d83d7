"""Documents packed into training sequences of a fixed number of tokens.

Overlong documents are first cut into full windows.  What is left of each
document goes, longest first, into the open window with the least room that
still holds it; a segment tree indexed by room finds that window.
"""

from __future__ import annotations

import json
import os
from array import array
from base64 import b64decode
from zlib import crc32

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import annotate, written

#: How the byte-pair vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 0


def encoding(ranks: bytes, added: dict[str, int] | None = None) -> tiktoken.Encoding:
    """The byte-pair encoding of a file with one base64 token and its rank per line.

    ``added`` tokens stand for their text as a whole, wherever it occurs.
    """
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens=added or {},
                             mergeable_ranks={b64decode(token): int(rank) for token, rank in pairs})


class RoomTree:
    """Open windows by the room they have left."""

    def __init__(self, width: int):
        self.leaves = 1 << width.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(width + 1)]

    def _count(self, room: int, change: int) -> None:
        at = room + self.leaves
        while at:
            self.open[at] += change
            at >>= 1

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def tightest(self, need: int) -> tuple[int, int] | None:
        """Take out the (room, window) with the least room that is at least ``need``."""
        at = need + self.leaves
        while not self.open[at]:
            while at & 1:  # a right child: what follows it hangs on an ancestor
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        room = at - self.leaves
        self._count(room, -1)
        return room, self.windows[room].pop()


def best_fit(lengths: list[int], width: int) -> list[tuple[int, int]]:
    """(window, offset) of each length, all between 1 and ``width``, by best-fit decreasing."""
    tree, out, windows = RoomTree(width), [(0, 0)] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.tightest(lengths[i])
        room, window = found or (width, windows)
        windows += found is None
        out[i] = (window, width - room)
        if room > lengths[i]:
            tree.add(room - lengths[i], window)
    return out


def added_tokens(path: str) -> dict[str, int]:
    """Tokens that the tokenizer file beside a rank file adds to its vocabulary; none without such a file."""
    beside = os.path.splitext(path)[0] + ".json"
    if not os.path.exists(beside):
        return {}
    with open(beside, encoding="utf-8") as f:
        return {token["content"]: token["id"] for token in json.load(f)["added_tokens"]}


def cut(docs: DataFrame, ranks: bytes, text: str = "text", width: int = 1024, added: dict[str, int] | None = None) -> DataFrame:
    """Documents as pieces of at most ``width`` tokens: full windows, then the rest.

    Replaces ``text`` by start, length, ids_crc32, doc_tokens and ``turn``, the
    piece's number within its task.  A null or empty text is the end token alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    fields = "start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,turn:bigint"

    def make():
        encode, turn = encoding(shared.value, added).encode, TaskContext.get().partitionId()

        def pieces(value):
            nonlocal turn
            ids = array("I", encode(value or "", allowed_special="all") + [END]).tobytes()
            total, out = len(ids) // 4, []
            for start in range(0, total, width):
                part = ids[4 * start:4 * (start + width)]
                turn += 1
                out.append({"start": start, "length": len(part) // 4, "ids_crc32": crc32(part), "doc_tokens": total, "turn": turn})
            return out
        return lambda texts: [[pieces(t) for t in texts]]

    kept = [c for c in docs.columns if c != text and f"{c}:bigint" not in fields.split(",")]
    return annotate(docs, text, make, f"piece array<struct<{fields}>>").select(*kept, F.inline("piece"))


def pack(docs: DataFrame, tokenizer_dir: str | None = None, file: str = "byte_bpe_50k.tiktoken", text: str = "text",
         width: int = 1024, group_pieces: int = 50_000) -> DataFrame:
    """Pack ``docs`` into sequences of at most ``width`` tokens; one row per piece.

    Adds sequence_id and offset to the columns of ``cut``.  Pieces are dealt
    out by turns to groups of about ``group_pieces``, each packed in a task of
    its own from lengths alone; a group leaves a few sequences part empty,
    which its size makes negligible.  Pieces of one length are placed in the order
    in which they were cut.  Columns named like an added one are replaced.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file)
    with open(path, "rb") as f:
        pieces = written(cut(docs.drop("sequence_id", "offset"), f.read(), text, width, added_tokens(path)), "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))

    schema = pieces.drop("turn").schema.add("sequence_id", "long").add("offset", "long")

    def place(key: tuple, group: pa.Table) -> pa.Table:
        placed = best_fit(group.column("length").to_pylist(), width)
        first = key[0].as_py() << 32
        return (group.drop_columns(["turn", "_group"])
                .append_column("sequence_id", pa.array([first + window for window, _ in placed], pa.int64()))
                .append_column("offset", pa.array([offset for _, offset in placed], pa.int64())))

    return pieces.withColumn("_group", F.col("turn") % groups).groupBy("_group").applyInArrow(place, schema)
