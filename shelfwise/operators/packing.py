"""Bin packing of weighted keys, one independent packing per scope.

Packing is sequential by nature: each item's bin depends on every earlier
placement.  So the data rows are first aggregated on Spark to one row per
key (its weight); only that small item table reaches the packer, which runs
as ``groupBy(scope).applyInPandas`` so that many scopes (days, tenants,
catalog parts) are packed in parallel on the executors.

Rules (first fit, optionally with a bin limit):

1. Items are taken in the given order (by default weight descending, then key).
2. Capacity defaults to the weight of the first item.
3. Start with one empty bin, id 0; ids are 0-based in creation order.
4. An item goes to the lowest-numbered bin with ``load + weight <= capacity``.
5. If none fits and the bin limit is not reached (or there is none), a new bin
   is opened, even for an item that alone exceeds capacity.
6. Otherwise the item goes to the bin with the least load, beyond capacity;
   a tie for least load goes to the highest bin id.

First fit finds the lowest bin with room through a max-segment-tree over the
bins' free space, so packing n items costs O(n log bins).
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The packer runs in Python workers; pickling this module's functions by value
# ships them with the task, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _FreeSpaceTree:
    """Max-segment-tree over bins' free capacity: find the lowest bin with room in O(log n)."""

    def __init__(self) -> None:
        self.size = 1
        self.tree = [float("-inf")] * 2

    def _grow(self) -> None:
        old = self.tree
        old_size = self.size
        self.size *= 2
        self.tree = [float("-inf")] * (2 * self.size)
        for i in range(old_size):
            self.tree[self.size + i] = old[old_size + i]
        for i in range(self.size - 1, 0, -1):
            self.tree[i] = max(self.tree[2 * i], self.tree[2 * i + 1])

    def set(self, index: int, free: float) -> None:
        while index >= self.size:
            self._grow()
        i = self.size + index
        self.tree[i] = free
        i //= 2
        while i:
            self.tree[i] = max(self.tree[2 * i], self.tree[2 * i + 1])
            i //= 2

    def first_with_room(self, need: float, start: int = 0) -> int:
        """Lowest index from ``start`` on whose free space is >= need, or -1."""
        i = self.size + start
        if start >= self.size:
            return -1
        while self.tree[i] < need:
            while i & 1:  # a right child: what follows it hangs on an ancestor
                i //= 2
            if not i:
                return -1
            i += 1
        while i < self.size:
            i = 2 * i if self.tree[2 * i] >= need else 2 * i + 1
        return i - self.size


def pack_items(weights: Sequence, capacity=None, max_bins: int | None = None) -> list[int]:
    """Bin id of each item, for items already in packing order."""
    if not len(weights):
        return []
    cap = weights[0] if capacity is None else capacity
    slack = 1e-9 if any(isinstance(x, float) for x in (cap, *weights)) else 0
    loads = [0]
    tree = _FreeSpaceTree()
    tree.set(0, cap)
    bins: list[int] = []
    for w in weights:
        # Free space is a difference and may be off in the last digits, so the sum decides.
        need = w - slack * max(abs(w), abs(cap))
        b = tree.first_with_room(need)
        while b >= 0 and loads[b] + w > cap:
            b = tree.first_with_room(need, b + 1)
        if b < 0:
            if max_bins is None or len(loads) < max_bins:
                b = len(loads)
                loads.append(0)
            else:
                least = min(loads)
                b = max(i for i, load in enumerate(loads) if load == least)
        loads[b] += w
        tree.set(b, cap - loads[b])
        bins.append(b)
    return bins


def _packer(capacity, max_bins, weight_is_integral: bool):
    def pack_scope(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq", kind="stable")
        if pdf["weight"].isna().any() or (pdf["weight"] < 0).any():
            raise ValueError(f"scope {pdf['scope'].iloc[0]!r}: weights must be non-null and non-negative")
        cast = int if weight_is_integral else float
        bins = pack_items([cast(w) for w in pdf["weight"]], capacity, max_bins)
        out = pdf[["scope", "key", "weight", "seq"]].copy()
        out["bin_id"] = pd.array(bins, dtype="int32")
        return out

    return pack_scope


def pack(items: DataFrame, key_col: str = "key", weight_col: str = "weight", scope_col: str | None = None,
         order: Sequence[Column] | None = None, capacity=None, max_bins: int | None = None) -> DataFrame:
    """Pack the items of each scope into bins.

    ``items`` holds (scope, key) rows with non-negative, non-null weights.
    ``order`` is the packing order within a scope (default weight
    descending, then key ascending); with the default order, repeated keys
    are first combined into one item whose weight is their sum.  Returns
    scope, key, weight, seq (0-based place in the order) and bin_id (int).
    Without ``scope_col`` all items form one scope ("").
    """
    scope = F.col(scope_col).cast("string") if scope_col else F.lit("")
    if not order:
        keyed = items.select(scope.alias("_scope_key"), F.col(key_col).alias(key_col), F.col(weight_col).alias(weight_col))
        summed = keyed.groupBy("_scope_key", key_col).agg(F.sum(weight_col).alias(weight_col))
        items = summed.withColumn(weight_col, F.col(weight_col).cast(items.schema[weight_col].dataType))
        scope = F.col("_scope_key")
    order = list(order) if order else [F.col(weight_col).desc(), F.col(key_col).asc()]
    weight_type = items.schema[weight_col].dataType.simpleString()
    integral = weight_type in ("bigint", "int", "smallint", "tinyint")
    weight_sql = "bigint" if integral else "double"
    seq = F.row_number().over(Window.partitionBy("_scope").orderBy(*order)) - 1
    staged = items.withColumn("_scope", scope).select(
        F.col("_scope").alias("scope"),
        F.col(key_col).cast("string").alias("key"),
        F.col(weight_col).cast(weight_sql).alias("weight"),
        seq.cast("int").alias("seq"),
    )
    schema = f"scope string, key string, weight {weight_sql}, seq int, bin_id int"
    return staged.groupBy("scope").applyInPandas(_packer(capacity, max_bins, integral), schema)
