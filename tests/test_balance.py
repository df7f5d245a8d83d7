"""Packing goldens, packing against a simple loop, and physical placement checks."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import brute
from conftest import as_dicts
from shelfwise.operators.packing import pack, pack_items
from shelfwise.plans import balance

GOLDENS = [
    # weights, max_bins, capacity, expected bins
    ([9, 8, 7, 6, 5, 4, 3, 2, 1, 0], None, None, [0, 1, 2, 3, 4, 4, 3, 2, 1, 0]),
    ([9, 7, 6, 5, 5, 4, 3, 2, 1], None, 9, [0, 1, 2, 3, 4, 3, 2, 1, 4]),
    ([9, 7, 6, 5, 5, 4, 3, 2, 1], 3, 9, [0, 1, 2, 2, 1, 0, 2, 1, 0]),
    ([5, 5, 5], 2, None, [0, 1, 1]),
    ([12, 4], None, 10, [1, 0]),
    ([10, 1, 1], 16, None, [0, 1, 1]),
    ([2, 5, 1], None, None, [0, 1, 2]),
]


@pytest.mark.parametrize("weights,max_bins,capacity,want", GOLDENS)
def test_goldens(weights, max_bins, capacity, want):
    assert pack_items(weights, capacity, max_bins) == want == brute.pack(weights, capacity, max_bins)


def test_pack_items_matches_simple_loop():
    rng = random.Random(7)
    for _ in range(300):
        weights = [rng.randint(0, 50) for _ in range(rng.randint(1, 60))]
        cap = rng.choice([None, rng.randint(1, 80)])
        n = rng.choice([None, 1, 2, 3, 16])
        assert pack_items(weights, cap, n) == brute.pack(weights, cap, n)


def test_pack_many_scopes_on_spark(spark):
    rng = random.Random(3)
    rows = [(f"s{s}", f"k{i}", rng.randint(1, 100)) for s in range(20) for i in range(rng.randint(1, 30))]
    items = spark.createDataFrame(rows, "scope string, key string, weight long")
    got = {(r["scope"], r["key"]): (r["bin_id"], r["seq"]) for r in pack(items, scope_col="scope", max_bins=4).collect()}
    for s in {r[0] for r in rows}:
        scoped = sorted([r for r in rows if r[0] == s], key=lambda r: (-r[2], r[1]))
        bins = brute.pack([w for _, _, w in scoped], None, 4)
        for seq, ((_, key, _), b) in enumerate(zip(scoped, bins)):
            assert got[(s, key)] == (b, seq)


def test_pack_n_bins_on_catalog(spark, data_root):
    tables = f"{data_root}/sf0.1"
    shelves = sorted(brute.catalog_shelves(tables), key=lambda r: (-r["n_bytes"], r["shelf"].encode()))
    want = brute.pack([s["n_bytes"] for s in shelves], None, 16)
    got = {r["shelf"]: (r["bin_id"], r["seq"]) for r in balance.pack_n_bins(spark, tables).collect()}
    assert got == {s["shelf"]: (b, i) for i, (s, b) in enumerate(zip(shelves, want))}


def test_partitions_equal_bins(spark, data_root):
    tables = f"{data_root}/sf0.1"
    bins = {r["shelf"]: r["bin_id"] for r in balance.bin_assignment(spark, tables).collect()}
    rows = balance.repartition_by_assignment(spark, tables).collect()
    assert len(rows) == len(brute.catalog_entries(tables))
    assert all(r["partition"] == bins[r["shelf"]] for r in rows)
    report = as_dicts(balance.partition_load_report(spark, tables), sort_by=["partition"])
    assert [r["partition"] for r in report] == list(range(16))
    assert sum(r["n_rows"] for r in report) == len(rows)
    assert sum(r["n_shelves"] for r in report) == len(bins)


def test_even_placement_keeps_shelves_whole(spark, data_root):
    tables = f"{data_root}/sf0.1"
    rows = balance.repartition_even(spark, tables).collect()
    n = len(brute.catalog_shelves(tables))
    where = {}
    for r in rows:
        assert 0 <= r["partition"] < n
        assert where.setdefault(r["shelf"], r["partition"]) == r["partition"]
    assert len(rows) == len(brute.catalog_entries(tables))


def test_balance_job(spark, data_root):
    tables = f"{data_root}/sf0.1"
    rows = balance.balance_job(spark, tables).collect()
    assert all(r["partition"] == r["bin_id"] for r in rows)
    assert max(r["bin_id"] for r in rows) + 1 == rows[0]["n_bins"] <= 16


def test_apply_per_group_adds_no_exchange_after_placement(spark, data_root):
    tables = f"{data_root}/sf0.01"
    df = balance.apply_per_group(spark, tables)
    plan = df._jdf.queryExecution().executedPlan().toString()
    head = plan.split("FlatMapGroupsInPandas")[1] if "FlatMapGroupsInPandas" in plan else plan
    # The grouped Python step sits directly on the by-id exchange: no hash exchange in between.
    before_next_exchange = head.split("Exchange")[0]
    assert "hashpartitioning" not in before_next_exchange.lower()
    stats = {r["shelf"]: r for r in df.collect()}
    docs = brute.documents(tables)
    for shelf in {d["shelf"] for d in docs}:
        mine = [d for d in docs if d["shelf"] == shelf]
        all_terms = [t for d in mine for t in brute.terms(d["text"])]
        assert stats[shelf]["n_books"] == len(mine)
        assert stats[shelf]["n_terms"] == len(all_terms)
        assert stats[shelf]["n_distinct_terms"] == len(set(all_terms))


def test_weights(spark, data_root):
    tables = f"{data_root}/sf0.1"
    shelves = {s["shelf"]: s for s in brute.catalog_shelves(tables)}
    top_books = max(s["n_books"] for s in shelves.values())
    top_bytes = max(s["n_bytes"] for s in shelves.values())
    for r in balance.weight_blended(spark, tables).collect():
        s = shelves[r["shelf"]]
        assert abs(r["weight"] - (s["n_books"] / top_books + s["n_bytes"] / top_bytes)) < 1e-12
    assert {r["shelf"]: r["weight"] for r in balance.weight_by_size(spark, tables).collect()} == {
        k: v["n_bytes"] for k, v in shelves.items()}
    assert {r["shelf"]: r["weight"] for r in balance.weight_by_count(spark, tables).collect()} == {
        k: v["n_books"] for k, v in shelves.items()}


weights_lists = st.lists(st.integers(min_value=0, max_value=1000), min_size=1, max_size=80)


@settings(max_examples=300, deadline=None)
@given(weights_lists, st.one_of(st.none(), st.integers(min_value=1, max_value=1500)))
def test_first_fit_properties(weights, capacity):
    bins = pack_items(weights, capacity)
    cap = weights[0] if capacity is None else capacity
    assert len(bins) == len(weights)
    loads, members = {}, {}
    for w, b in zip(weights, bins):
        loads[b] = loads.get(b, 0) + w
        members[b] = members.get(b, 0) + 1
    # A bin exceeds capacity only when it holds a single item.
    assert all(loads[b] <= cap or members[b] == 1 for b in loads)
    assert sum(loads.values()) == sum(weights)
    assert bins == brute.pack(weights, capacity)


@settings(max_examples=300, deadline=None)
@given(weights_lists, st.integers(min_value=1, max_value=20))
def test_n_bins_properties(weights, n):
    bins = pack_items(weights, None, n)
    assert len(bins) == len(weights)
    assert max(bins) < n
    assert bins == brute.pack(weights, None, n)


def test_repeated_keys_are_combined(spark):
    items = spark.createDataFrame([("a", 5), ("b", 4), ("a", 3), ("c", 9)], "key string, weight long")
    got = {r["key"]: (r["weight"], r["bin_id"], r["seq"]) for r in pack(items, max_bins=2).collect()}
    # Items in order: c 9, a 8 (5 + 3), b 4; capacity 9.
    assert got == {"c": (9, 0, 0), "a": (8, 1, 1), "b": (4, 1, 2)}
