"""Texts brought to placed entries, and one URL with very many entries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from brute import documents
from shelfwise.plans import balance
from shelfwise.sources.files import attach_texts
from shelfwise.sources.tables import SCHEMAS


def test_entries_of_a_hot_url_are_spread_over_tasks(spark):
    entries = spark.range(5000).selectExpr("'s' || id as shelf", "0 as pos", "if(id < 4000, 'hot', 'u' || id) as url")
    files = spark.createDataFrame([(1, "hot", None, 200, None, "the text", None)] * 2 + [(2, "u4000", None, None, None, None, "timeout")],
                                  SCHEMAS["book_files"])
    got = attach_texts(entries, files, strip=False).withColumn("task", F.spark_partition_id())
    hot = got.where("url = 'hot'")
    assert got.count() == 5000 and hot.where("text = 'the text' and error is null and n_bytes = 8").count() == 4000
    assert hot.select("task").distinct().count() > 4
    assert {r.error for r in got.where("url <> 'hot'").select("error").distinct().collect()} == {"timeout", "not downloaded"}


@pytest.mark.parametrize("table_set", ["sf0.01", "sf0.1"])
def test_full_bins_are_used_and_even(spark, data_root, table_set):
    rows = balance.balance_job_full_bins(spark, f"{data_root}/{table_set}").collect()
    loads = {b: [r.weight for r in rows if r.bin_id == b] for b in range(16)}
    used = sum(bool(w) for w in loads.values())
    assert used == min(16, sum(r.weight > 0 for r in rows)) and {(r.n_bins, r.partition == r.bin_id) for r in rows} == {(used, True)}
    least = min(map(sum, loads.values()))
    assert all(sum(w) - min(w) <= least + 1e-9 for w in loads.values() if w)
