"""A dataset manifest: hash trees over the rows of a table, with a proof for every row.

Every row is a leaf.  Each tree (say, a source) hashes runs of three neighbours
up to one digest, and the digests of all trees are hashed likewise to the root.
A row's proof holds the digests beside its path; with them alone the row can be
checked against the root.

The trees are processed forward in time: a node's label is its level and place,
and a priority queue ordered by label delivers digests from children to their
parent.  Trees are cut into blocks of bounded size.  Within a block the queue is
in memory; messages that leave it are rows of a table, which Spark brings to the
block of their label.  A second sweep in reverse order delivers to every
node the part of the proof above it.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.texts import written

FAN = 3
#: Levels that one block spans: up to 3 ** 8 = 6,561 nodes are hashed in one go.
SPAN = 8
#: Digests before and after the path, from the lowest level up.
PROOF = "array<struct<before: string, after: string>>"


def digest(*columns: str | Column) -> Column:
    """SHA-256 over the columns' values, each null as ``-``, others as byte count, colon and value."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(p).cast("string"), F.lit(":"), p), F.lit("-")) for p in parts]), 256)


def folded(leaf: str, proof: str = "proof") -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, F.col(leaf), lambda d, run: F.sha2(F.concat(run["before"], d, run["after"]), 256))


def siblings(proof: str = "proof") -> Column:
    """All digests of a proof as one text, level by level, left to right."""
    return F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), "")


def _height(nodes: int) -> int:
    """Levels from a tree's nodes to its top, or to the end of the block."""
    levels = 0
    while nodes > 1 and levels < SPAN:
        nodes, levels = -(-nodes // FAN), levels + 1
    return levels


def _forward(places: list[int], digests: list[str], height: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """Deliver digests to parents in label order: the block's top digest, and all runs of siblings."""
    queue = [(0, at, d) for at, d in zip(places, digests)]
    heapify(queue)
    runs = []
    while queue[0][0] < height:
        level, at, first = heappop(queue)
        run, parent = [first], at // FAN
        while queue and queue[0][0] == level and queue[0][1] // FAN == parent:
            run.append(heappop(queue)[2])
        runs.append((level, parent, run))
        heappush(queue, (level + 1, parent, sha256("".join(run).encode()).hexdigest()))
    return queue[0][2], runs


def _backward(runs: list[tuple[int, int, list[str]]], height: int, block: int, above: list[dict]) -> dict[int, list[dict]]:
    """Deliver proofs downwards, from ``above`` for the block's top to every node, by place."""
    proofs = {(height, block): above}
    for level, parent, run in reversed(runs):
        rest = proofs.pop((level + 1, parent))
        for k in range(len(run)):
            beside = {"before": "".join(run[:k]), "after": "".join(run[k + 1:])}
            proofs[level, parent * FAN + k] = [beside, *rest]
    return {at: proof for (_, at), proof in proofs.items()}


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place`` (from 0, in ``order`` within the tree) and ``total`` to written rows.

    Rows are sorted by range, so a tree with most rows is spread over tasks.
    """
    part = F.shiftright("_id", 33).alias("_part")
    keys = ["tree", *order]
    rows = written(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("_id", F.monotonically_increasing_id()), "nodes").select("*", part)
    tree = Window.partitionBy("tree")
    starts = (rows.groupBy("_part", "tree").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
              .select("_part", "tree", "_first", F.sum("_n").over(tree).alias("total"),
                      (F.sum("_n").over(tree.orderBy("_part")) - F.col("_n")).alias("_before")))
    return (rows.join(starts, ["_part", "tree"]).withColumn("place", F.col("_id") - F.col("_first") + F.col("_before"))
            .drop("_part", "_id", "_first", "_before"))


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"place div {FAN ** SPAN}"))


def _up(nodes: DataFrame) -> list[DataFrame]:
    """Hash every tree to its top, a block at a time: the nodes of each round, from ``nodes`` to the tops."""

    def top(key: tuple, block: pa.Table) -> pa.Table:
        height = _height(block["total"][0].as_py())
        value, _ = _forward(block["place"].to_pylist(), block["digest"].to_pylist(), height)
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()],
                         "total": [-(-block["total"][0].as_py() // FAN ** height)], "digest": [value]})

    rounds = [nodes]
    while len(rounds) == 1 or not rounds[-1].where("total > 1").isEmpty():
        below = _blocks(rounds[-1].select("tree", "place", "total", "digest"))
        rounds.append(written(below.groupBy("tree", "block").applyInArrow(
            top, "tree string, place long, total long, digest string"), "digests"))
    return rounds


def _down(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """Give the nodes of one round their proofs and the roots, from the round above."""
    schema = nodes.drop("total").schema
    for name in ("subroot", "root"):
        schema = schema.add(name, "string")
    schema = schema.add("proof", tops.schema["proof"].dataType)
    proof_type = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))

    def deliver(key: tuple, block: pa.Table, top: pa.Table) -> pa.Table:
        height = _height(block["total"][0].as_py())
        places = block["place"].to_pylist()
        _, runs = _forward(places, block["digest"].to_pylist(), height)
        proofs = _backward(runs, height, places[0] // FAN ** height, top["proof"][0].as_py())
        out = block.drop_columns(["total", "block"])
        for name in ("subroot", "root"):
            out = out.append_column(name, pa.array([top[name][0].as_py()] * len(places), pa.string()))
        return out.append_column("proof", pa.array([proofs[at] for at in places], proof_type))

    above = tops.select("tree", F.col("place").alias("block"), "subroot", "root", "proof")
    return _blocks(nodes).groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(deliver, schema)


def _prove(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Carry roots and proofs from the tops of all trees down to the nodes of the first round."""
    for nodes in reversed(rounds[:-1]):
        tops = _down(nodes, tops)
    return tops


def prove(leaves: DataFrame, tree: str, order: Sequence[str], leaf: str = "leaf") -> DataFrame:
    """Add subroot, root and proof to rows that carry a ``leaf`` digest.

    ``leaves`` should be narrow: all its columns are sorted and shuffled.  Rows of
    a tree stand in the ``order`` given, equal ones by their leaf; a null tree is a
    tree of its own and comes first, the others in byte order.  Repeated rows are
    leaves of their own, and an empty table gives none.  Columns that are named
    like an added one are replaced.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    nodes = leaves.select(F.struct(*kept).alias("row"), name.alias("tree"), F.col(leaf).alias("digest"))
    rounds = _up(_numbered(nodes, [f"row.{c}" for c in order] + ["digest"]))

    subroots = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = _up(_numbered(subroots, ["name"]))
    top = upper[-1].select("tree", "place", F.lit("").alias("subroot"), F.col("digest").alias("root"),
                           F.array().cast(PROOF).alias("proof"))
    tops = _prove(upper, top).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"),
                                     F.col("digest").alias("subroot"), "root", "proof")
    return _prove(rounds, written(tops, "proofs")).select("row.*", "subroot", "root", "proof")


def audit(rows: DataFrame, fields: Sequence[str], received: dict[str, str], tree: str, order: Sequence[str]) -> DataFrame:
    """Build the manifest of ``rows`` and check a copy that was received against its root.

    A leaf covers ``fields``.  ``received`` names the column that holds the copy's
    value of a field; the other fields arrived as they were.  Returns ``order``,
    leaf, subroot, root, proof_sha256 (over all digests of the proof), the root that
    follows from the copy (folded_root) and whether it is the true one (verified).
    """
    leaves = written(rows.select(*dict.fromkeys([tree, *order]), digest(*fields).alias("leaf"),
                                 digest(*[received.get(f, f) for f in fields]).alias("copy")), "leaves")
    return prove(leaves, tree, order).select(
        *order, "leaf", "subroot", "root", F.sha2(siblings(), 256).alias("proof_sha256"), folded("copy").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
