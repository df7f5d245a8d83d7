"""Streams: the final tables after several batches, stops and restarts equal the batch answers."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

import brute
from shelfwise.streaming import mirror_status, search_volume, text_load


def _split_into_files(rows, schema, folder, n_files, order_key=None, seed=0):
    rows = list(rows)
    if order_key:
        rows.sort(key=order_key)
    else:
        random.Random(seed).shuffle(rows)
    size = max(1, -(-len(rows) // n_files))
    paths = []
    for i in range(0, len(rows), size):
        path = f"{folder}/part-{i // size:05d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows[i:i + size], schema=schema), path)
        paths.append(path)
    return paths


def _stage(paths, source, upto):
    """Make the first ``upto`` files visible in the stream's source folder."""
    import os
    import shutil
    os.makedirs(source, exist_ok=True)
    for p in paths[:upto]:
        target = f"{source}/{os.path.basename(p)}"
        if not os.path.exists(target):
            shutil.copy(p, target)


def test_text_load_stream_with_restart(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    table = pq.read_table(f"{tables}/book_files.parquet")
    staged = tmp_path / "staged"
    staged.mkdir()
    paths = _split_into_files(table.to_pylist(), table.schema, str(staged), 5)
    source, out, ckpt = str(tmp_path / "src"), str(tmp_path / "texts"), str(tmp_path / "ckpt")
    _stage(paths, source, 2)
    text_load.run_text_load(spark, source, out, ckpt, max_files_per_batch=1)
    _stage(paths, source, len(paths))
    text_load.run_text_load(spark, source, out, ckpt, max_files_per_batch=1)
    got = {r["url"]: (r["file_id"], r["text"], r["n_good"]) for r in text_load.merged_texts(spark, out).collect()}
    best, counts = {}, defaultdict(int)
    for r in table.to_pylist():
        if r["http_status"] == 200 and r["body"] is not None:
            counts[r["url"]] += 1
            key = (r["fetched_at"], r["file_id"])
            if r["url"] not in best or key > best[r["url"]][0]:
                best[r["url"]] = (key, r["file_id"], brute.strip(r["body"]))
    assert got == {u: (fid, text, counts[u]) for u, (_, fid, text) in best.items()}


def test_mirror_status_stream_out_of_order(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.01"
    table = pq.read_table(f"{tables}/mirror_listing.parquet")
    staged = tmp_path / "staged"
    staged.mkdir()
    paths = _split_into_files(table.to_pylist(), table.schema, str(staged), 6, seed=11)
    source, out, ckpt = str(tmp_path / "src"), str(tmp_path / "status"), str(tmp_path / "ckpt")
    for upto in (1, 4, 6):
        _stage(paths, source, upto)
        mirror_status.run_mirror_status(spark, source, out, ckpt, max_files_per_batch=2)
    got = {r["url"]: (r["check_id"], r["status"], r["n_checks"], r["available"])
           for r in mirror_status.merged_status(spark, out).collect()}
    latest, n = {}, defaultdict(int)
    for r in table.to_pylist():
        n[r["url"]] += 1
        key = (r["checked_at"], r["check_id"])
        if r["url"] not in latest or key > latest[r["url"]][0]:
            latest[r["url"]] = (key, r)
    assert got == {u: (r["check_id"], r["status"], n[u], r["status"] == 200) for u, (_, r) in latest.items()}


def test_search_volume_stream_counts_late_rows(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    table = pq.read_table(f"{tables}/search_log.parquet")
    rows = table.to_pylist()
    staged = tmp_path / "staged"
    staged.mkdir()
    paths = _split_into_files(rows, table.schema, str(staged), 4, order_key=lambda r: (r["logged_at"], r["search_id"]))
    source, out, ckpt = str(tmp_path / "src"), str(tmp_path / "volume"), str(tmp_path / "ckpt")
    _stage(paths, source, 2)
    search_volume.run_search_volume(spark, source, out, ckpt, max_files_per_batch=1)
    search_volume.compact(spark, out)  # later batches count from the snapshot of keys
    _stage(paths, source, 4)
    search_volume.run_search_volume(spark, source, out, ckpt, max_files_per_batch=1)
    got = {(r["window_start"], r["scope"]): (r["searches"], r["sessions"], r["blank"])
           for r in search_volume.volume_table(spark, out).collect()}
    search_volume.compact(spark, out)
    assert got == {(r["window_start"], r["scope"]): (r["searches"], r["sessions"], r["blank"])
                   for r in search_volume.volume_table(spark, out).collect()}
    searches, sessions, blank = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in rows:
        key = (r["searched_at"].replace(minute=0, second=0, microsecond=0, tzinfo=None), r["shelf_url"] or "*")
        searches[key].add(r["search_id"])
        sessions[key].add(r["session_id"])
        if r["query"] is None or r["query"].strip() == "":
            blank[key].add(r["search_id"])
    want = {k: (len(v), len(sessions[k]), len(blank[k])) for k, v in searches.items()}
    assert got == want


def test_compaction_keeps_results(spark, data_root, tmp_path):
    from shelfwise.streaming import mirror_status as ms

    tables = f"{data_root}/sf0.01"
    table = pq.read_table(f"{tables}/mirror_listing.parquet")
    staged = tmp_path / "staged"
    staged.mkdir()
    paths = _split_into_files(table.to_pylist(), table.schema, str(staged), 6, seed=3)
    source, out, ckpt = str(tmp_path / "src"), str(tmp_path / "status"), str(tmp_path / "ckpt")
    _stage(paths, source, 3)
    ms.run_mirror_status(spark, source, out, ckpt, max_files_per_batch=1)
    before = sorted(tuple(r) for r in ms.merged_status(spark, out).collect())
    ms.compact(spark, out)
    assert sorted(tuple(r) for r in ms.merged_status(spark, out).collect()) == before
    _stage(paths, source, 6)
    ms.run_mirror_status(spark, source, out, ckpt, max_files_per_batch=1)
    ms.compact(spark, out)
    _stage(paths, source, 6)
    got = sorted(tuple(r) for r in ms.merged_status(spark, out).collect())
    fresh_out, fresh_ckpt = str(tmp_path / "status2"), str(tmp_path / "ckpt2")
    ms.run_mirror_status(spark, source, fresh_out, fresh_ckpt, max_files_per_batch=2)
    assert got == sorted(tuple(r) for r in ms.merged_status(spark, fresh_out).collect())
