"""Reports and lookups against direct Python counts; approximate answers within their bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict


import brute
from conftest import as_dicts
from shelfwise.plans import balance, crawl, reports

# U+FFFD, the character a decoder leaves for bytes it could not decode.
REPLACEMENT = "\ufffd"


def test_book_files_quality(spark, data_root):
    tables = f"{data_root}/odd"
    files = brute.rows(tables, "book_files")
    by_id = defaultdict(list)
    for r in files:
        by_id[r["file_id"]].append(r)
    want = set()
    for fid, rs in by_id.items():
        for r in rs:
            body = r["body"]
            if r["http_status"] != 200 or body is None:
                want.add((fid, "failed"))
            if body is not None:
                lines = brute.split_lines(body)
                first = next((i for i, ln in enumerate(lines) if ln.startswith(brute.START_MARKERS)), None)
                if REPLACEMENT in body:
                    want.add((fid, "replacement_chars"))
                if first is None:
                    want.add((fid, "no_start_marker"))
                elif not any(ln.startswith(brute.END_MARKERS) for ln in lines[first + 1:]):
                    want.add((fid, "no_end_marker"))
            if r["charset"] is None:
                want.add((fid, "charset_unknown"))
        if len(rs) > 1:
            want.add((fid, "logged_twice"))
    got = {(r["file_id"], r["reason"]) for r in reports.book_files_quality(spark, tables).collect()}
    assert got == want


def _resolved(tables):
    latest = {}
    for r in brute.rows(tables, "mirror_listing"):
        key = (r["checked_at"], r["check_id"])
        if r["url"] not in latest or key > latest[r["url"]][0]:
            latest[r["url"]] = (key, r)
    out = {}
    for book_id in {e["book_id"] for e in brute.catalog_ids(tables)}:
        for suffix in (".txt", "-8.txt", "-0.txt"):
            url = brute.mirror_url(book_id, suffix)
            if url in latest and latest[url][1]["status"] == 200:
                out[book_id] = (url, latest[url][1]["n_bytes"])
                break
    return out


def test_resolve_and_coverage(spark, data_root):
    tables = f"{data_root}/sf0.1"
    resolved = _resolved(tables)
    got = {r["book_id"]: (r["url"], r["n_bytes"]) for r in crawl.resolve_urls(spark, tables).collect()}
    assert got == resolved
    good_urls = {r["url"] for r in brute.rows(tables, "book_files") if r["http_status"] == 200 and r["body"] is not None}
    per_shelf = defaultdict(lambda: [0, 0, 0, 0])
    for e in brute.catalog_ids(tables):
        s = per_shelf[e["shelf"]]
        s[0] += 1
        if e["book_id"] in resolved:
            s[1] += 1
            s[2] += resolved[e["book_id"]][1]
            s[3] += resolved[e["book_id"]][0] in good_urls
    got = {r["shelf"]: [r["n_entries"], r["n_resolved"], r["resolved_bytes"], r["n_downloaded"]]
           for r in reports.mirror_coverage_report(spark, tables).collect()}
    assert got == dict(per_shelf)
    manifest = {r["shelf"]: r for r in crawl.shelf_manifest(spark, tables).collect()}
    for shelf, (n, nr, nb, _) in per_shelf.items():
        assert manifest[shelf]["n_books"] == nr and manifest[shelf]["n_bytes"] == nb


def test_title_lookup_and_pairing(spark, data_root):
    tables = f"{data_root}/sf0.1"
    entries = brute.catalog_entries(tables)
    first = {}
    for e in sorted(entries, key=lambda e: (e["shelf"].encode(), e["pos"])):
        first.setdefault(e["book_id"], e["title"])
    got = {r["book_id"]: (r["title"], r["found"]) for r in reports.book_title_lookup(spark, tables).collect()}
    assert got == {i: (first.get(i, "(untitled)"), i in first) for i in {e["book_id"] for e in brute.catalog_ids(tables)}}
    listed = Counter(e["shelf"] for e in brute.catalog_ids(tables))
    pairing = {r["shelf"]: r for r in reports.catalog_pairing_report(spark, tables).collect()}
    by_shelf = defaultdict(list)
    for e in entries:
        by_shelf[e["shelf"]].append(e)
    assert pairing.keys() == by_shelf.keys()
    for shelf, es in by_shelf.items():
        bad = [e["pos"] for e in es if not e["id_matches_url"]]
        row = pairing[shelf]
        assert (row["n_entries"], row["n_mismatched"], row["first_mismatch_pos"]) == (len(es), len(bad), min(bad) if bad else None)
        assert row["n_lost"] == (listed[shelf] - len(es) if shelf in listed else None)


def test_corpus_counts_and_approximations(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs = brute.documents(tables)
    all_terms = [t for d in docs for t in brute.terms(d["text"])]
    counts = as_dicts(reports.corpus_counts(spark, tables))[0]
    assert counts == dict(n_shelves=len({d["shelf"] for d in docs}), n_entries=len(docs),
                          n_distinct_books=len({d["book_id"] for d in docs}),
                          n_with_text=sum(d["text"] is not None for d in docs),
                          n_terms=len(all_terms), n_distinct_terms=len(set(all_terms)))
    exact = defaultdict(set)
    for d in docs:
        exact[d["shelf"]].update(brute.terms(d["text"]))
    for r in reports.vocabulary_size_approx(spark, tables).collect():
        assert abs(r["distinct_terms"] - len(exact[r["shelf"]])) <= 0.05 * len(exact[r["shelf"]])
    n = len(docs)
    df = Counter(t for d in docs for t in set(brute.terms(d["text"])))
    got = {r["term"]: r["df_est"] for r in reports.term_doc_frequency_approx(spark, tables).collect()}
    assert all(t in got for t, c in df.items() if c >= 0.01 * n)
    assert all(df[t] >= 0.005 * n and abs(v - df[t]) <= 0.005 * n for t, v in got.items())
    sizes = defaultdict(list)
    for d in docs:
        if d["n_bytes"] is not None:
            sizes[d["shelf"]].append(d["n_bytes"])
    for r in reports.book_size_quantiles_approx(spark, tables).collect():
        values = sorted(sizes[r["shelf"]])
        assert r["n"] == len(values)
        for q, got_value in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * len(values))
            positions = [i + 1 for i, v in enumerate(values) if v == got_value]
            assert any(abs(p - target) <= max(1, 0.01 * len(values)) for p in positions)


def test_crawl_status_and_latest_fetch(spark, data_root):
    tables = f"{data_root}/odd"
    pages = brute.rows(tables, "wiki_pages")
    by_url = defaultdict(dict)
    for r in pages:
        by_url[r["url"]][r["page_id"]] = r
    got = {r["url"]: r for r in crawl.crawl_status_report(spark, tables).collect()}
    assert got.keys() == by_url.keys()
    for url, fetches in by_url.items():
        failed = {pid for pid, r in fetches.items() if r["status"] != 200 or r["html"] is None}
        last = max(fetches.values(), key=lambda r: (r["fetched_at"], r["page_id"]))
        row = got[url]
        assert (row["n_fetches"], row["n_failed"], row["last_status"], row["needs_refetch"]) == (
            len(fetches), len(failed), last["status"], last["page_id"] in failed)
    latest = {r["url"]: r["page_id"] for r in crawl.latest_page_fetch(spark, tables).collect()}
    want = {}
    for url, fetches in by_url.items():
        good = [r for r in fetches.values() if r["status"] == 200 and r["html"] is not None]
        if good:
            want[url] = max(good, key=lambda r: (r["fetched_at"], r["page_id"]))["page_id"]
    assert latest == want


def test_searched_entries_and_drift(spark, data_root):
    tables = f"{data_root}/sf0.01"
    searched = defaultdict(set)
    for r in brute.rows(tables, "search_log"):
        if r["shelf_url"] is not None:
            searched[r["shelf_url"]].add(r["search_id"])
    got = {(r["shelf"], r["pos"]): r["searches"] for r in reports.searched_shelf_entries(spark, tables).collect()}
    assert got == {(e["shelf"], e["pos"]): len(searched[e["shelf"]]) for e in brute.catalog_entries(tables)
                   if e["shelf"] in searched}
    drift = {r["shelf"]: r for r in crawl.catalog_drift(spark, tables).collect()}
    catalog = defaultdict(list)
    for e in brute.catalog_ids(tables):
        catalog[e["shelf"]].append(e["book_id"])
    crawl_side = defaultdict(list)
    for r in crawl.shelf_members(spark, tables).collect():
        crawl_side[r["shelf"]].append(r["book_id"])
    assert drift.keys() == set(catalog) | set(crawl_side)
    for shelf, row in drift.items():
        c, w = catalog.get(shelf, []), crawl_side.get(shelf, [])
        assert (row["in_catalog"], row["in_crawl"], row["n_catalog"], row["n_crawl"]) == (bool(c), bool(w), len(c), len(w))
        assert (row["n_added"], row["n_removed"]) == (len(set(w) - set(c)), len(set(c) - set(w)))


def test_skew_reports(spark, data_root):
    tables = f"{data_root}/sf0.1"
    shelves = brute.catalog_shelves(tables)
    books = sorted(s["n_books"] for s in shelves)
    sizes = sorted(s["n_bytes"] for s in shelves)
    mid = math.ceil(len(shelves) / 2) - 1
    row = as_dicts(balance.shelf_skew_report(spark, tables))[0]
    assert (row["n_shelves"], row["n_entries"], row["median_books"], row["median_bytes"], row["max_books"],
            row["total_bytes"]) == (len(shelves), sum(books), books[mid], sizes[mid], books[-1], sum(sizes))
    report = {r["placement"]: r for r in balance.placement_skew_report(spark, tables).collect()}
    assert report["packed"]["n_partitions"] == 16
    assert report["stored"]["n_partitions"] == len({s["source_file"] for s in shelves})
    assert report["packed"]["max_over_mean"] <= report["stored"]["max_over_mean"] * 16


def test_pack_per_scope(spark, data_root):
    tables = f"{data_root}/sf0.1"
    by_scope = defaultdict(list)
    for s in brute.catalog_shelves(tables):
        by_scope[s["source_file"]].append(s)
    got = {r["shelf"]: (r["scope"], r["bin_id"]) for r in balance.pack_per_scope(spark, tables).collect()}
    for scope, shelves in by_scope.items():
        shelves.sort(key=lambda s: (-s["n_bytes"], s["shelf"].encode()))
        for s, b in zip(shelves, brute.pack([s["n_bytes"] for s in shelves], None, 4)):
            assert got[s["shelf"]] == (scope, b)


def test_bin_contents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    packed = sorted(balance.pack_n_bins(spark, tables).collect(), key=lambda r: r["seq"])
    contents = {r["bin_id"]: r for r in balance.bin_contents(spark, tables).collect()}
    assert sum(r["load"] for r in contents.values()) == sum(r["weight"] for r in packed)
    for b, row in contents.items():
        assert row["items"] == [r["shelf"] for r in packed if r["bin_id"] == b]


def test_shelf_vector_maps(spark, data_root):
    tables = f"{data_root}/sf0.01"
    ref = brute.across_groups(brute.documents(tables))
    got = {r["shelf"]: (dict(r["vector"]), r["n_terms"]) for r in reports.shelf_vector_maps(spark, tables).collect()}
    assert got.keys() == ref.keys()
    for shelf, vec in ref.items():
        assert got[shelf][1] == len(vec)
        for term, score, _ in vec:
            assert math.isclose(got[shelf][0][term], score, rel_tol=1e-12, abs_tol=1e-15)


def test_catalog_quarantine_on_odd_rows(spark):
    from shelfwise.sources import catalog as cat
    # Catalog lines made up for the test: one good line, one truncated, one with a bad id list.
    lines = spark.createDataFrame([
        (1, "ebook_manifest/part-00000", '["S" {:ebooks ([[1 "t"] "u"]), :size 3}]'),
        (2, "ebook_manifest/part-00000", '["S" {:ebooks ([[1 "t"] "u"'),
        (3, "shelf_ids/part-00000", '["S" (1 x 2)]'),
    ], "line_id long, source_file string, line string")
    bad = cat.manifest_quarantine(lines).unionByName(cat.ids_quarantine(lines))
    assert sorted(r["line_id"] for r in bad.collect()) == [2, 3]
