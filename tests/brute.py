"""Plain-Python brute-force computations, written independently of the Spark code.

They read the same Parquet tables with pyarrow and follow the written rules
step by step (a hand-written parser for the catalog notation, line lists for
boilerplate, dictionaries for TF-IDF), so that tests can compare the Spark
results with a second, obviously-correct derivation on small inputs.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

START_MARKERS = (
    "*** BEGIN OF THE OPEN SHELF EBOOK",
    "*** BEGIN OF THIS OPEN SHELF EBOOK",
    "Produced by",
    "E-text prepared by",
    "Transcribed by",
)
END_MARKERS = (
    "*** END OF THE OPEN SHELF EBOOK",
    "*** END OF THIS OPEN SHELF EBOOK",
    "End of the Open Shelf",
    " End of this Open Shelf",
)
STOP = {"", "a", "all", "and", "any", "are", "for", "in", "is", "it", "of", "on", "or", "our", "so",
        "that", "the", "this", "to", "we"}
MIRROR = "http://mirror.example.net"


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


# ---------------------------------------------------------------- catalog notation


class ParseError(Exception):
    pass


class _Reader:
    """Recursive-descent reader for the catalog's data notation (strings, numbers, keywords,
    nil, vectors, lists and maps; commas are white space)."""

    def __init__(self, text: str) -> None:
        self.s = text
        self.i = 0

    def ws(self) -> None:
        while self.i < len(self.s) and (self.s[self.i].isspace() or self.s[self.i] == ","):
            self.i += 1

    def value(self):
        self.ws()
        if self.i >= len(self.s):
            raise ParseError("end of input")
        c = self.s[self.i]
        if c == '"':
            return self.string()
        if c in "[(":
            close = "]" if c == "[" else ")"
            self.i += 1
            items = []
            while True:
                self.ws()
                if self.i >= len(self.s):
                    raise ParseError("unclosed")
                if self.s[self.i] == close:
                    self.i += 1
                    return ("vec" if c == "[" else "list", items)
                items.append(self.value())
        if c == "{":
            self.i += 1
            items = []
            while True:
                self.ws()
                if self.i >= len(self.s):
                    raise ParseError("unclosed map")
                if self.s[self.i] == "}":
                    self.i += 1
                    if len(items) % 2:
                        raise ParseError("odd map")
                    return ("map", dict(zip(items[0::2], items[1::2])))
                items.append(self.value())
        j = self.i
        while j < len(self.s) and not (self.s[j].isspace() or self.s[j] in ',[](){}"'):
            j += 1
        token = self.s[self.i:j]
        self.i = j
        if re.fullmatch(r"\d+", token):
            return int(token)
        if token.startswith(":"):
            return ("kw", token)
        if token == "nil":
            return None
        raise ParseError(f"bad token {token!r}")

    def string(self) -> str:
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                raise ParseError("unclosed string")
            c = self.s[self.i]
            if c == '"':
                self.i += 1
                return "".join(out)
            if c == "\\":
                if self.i + 1 >= len(self.s):
                    raise ParseError("dangling escape")
                n = self.s[self.i + 1]
                out.append({"n": "\n", '"': '"', "\\": "\\"}.get(n, "\\" + n))
                self.i += 2
                continue
            out.append(c)
            self.i += 1


def read_whole(line: str):
    r = _Reader(line)
    v = r.value()
    r.ws()
    if r.i != len(r.s):
        raise ParseError("trailing input")
    return v


def _first_string(node):
    if isinstance(node, str):
        return node
    if isinstance(node, tuple) and node[0] in ("vec", "list"):
        for item in node[1]:
            s = _first_string(item)
            if s is not None:
                return s
    return None


def parse_manifest(line: str):
    """(shelf, size, [(id, title, url)]) or None when the line does not parse."""
    try:
        v = read_whole(line)
        kind, items = v
        assert kind == "vec" and len(items) == 2 and isinstance(items[0], str)
        kind, m = items[1]
        assert kind == "map"
        ebooks = m[("kw", ":ebooks")]
        size = m[("kw", ":size")]
        assert ebooks[0] == "list" and isinstance(size, int)
        entries = []
        for e in ebooks[1]:
            assert e[0] == "vec" and len(e[1]) == 2
            pair, url = e[1]
            assert pair[0] == "vec" and len(pair[1]) == 2 and isinstance(url, str)
            book_id, title = pair[1]
            assert isinstance(book_id, int) and book_id < 2 ** 63
            if not isinstance(title, str):
                kind, node = title
                assert kind == "map"
                title = _first_string(node.get(("kw", ":content")))
            entries.append((book_id, title, url))
        return items[0], size, entries
    except (ParseError, AssertionError, KeyError, TypeError, ValueError):
        return None


def parse_ids(line: str):
    try:
        kind, items = read_whole(line)
        assert kind == "vec" and len(items) == 2 and isinstance(items[0], str)
        kind, ids = items[1]
        assert kind == "list" and all(isinstance(i, int) and i < 2 ** 63 for i in ids)
        return items[0], ids
    except (ParseError, AssertionError, TypeError, ValueError):
        return None


def _latest_per_shelf(tables_dir: str, prefix: str, parse):
    best = {}
    for r in rows(tables_dir, "catalog_lines"):
        if not r["source_file"].startswith(prefix):
            continue
        p = parse(r["line"])
        if p is None:
            continue
        if p[0] not in best or r["line_id"] > best[p[0]][0]:
            best[p[0]] = (r["line_id"], r["source_file"], p)
    return best


def id_matches_url(book_id: int, url: str) -> bool:
    parts = url.split("/")
    return len(parts) >= 2 and parts[-2] == str(book_id) and parts[-1] in {
        f"{book_id}.txt", f"{book_id}-8.txt", f"{book_id}-0.txt"}


def catalog_entries(tables_dir: str) -> list[dict]:
    out = []
    for shelf, (_, _, (_, size, entries)) in _latest_per_shelf(tables_dir, "ebook_manifest/", parse_manifest).items():
        for pos, (book_id, title, url) in enumerate(entries):
            out.append(dict(shelf=shelf, pos=pos, book_id=book_id, title=title, url=url, shelf_bytes=size,
                            id_matches_url=id_matches_url(book_id, url)))
    return out


def catalog_shelves(tables_dir: str) -> list[dict]:
    return [dict(shelf=shelf, source_file=src, n_books=len(entries), n_bytes=size)
            for shelf, (_, src, (_, size, entries)) in
            _latest_per_shelf(tables_dir, "ebook_manifest/", parse_manifest).items()]


def catalog_ids(tables_dir: str) -> list[dict]:
    out = []
    for shelf, (_, _, (_, ids)) in _latest_per_shelf(tables_dir, "shelf_ids/", parse_ids).items():
        for pos, book_id in enumerate(ids):
            out.append(dict(shelf=shelf, pos=pos, book_id=book_id))
    return out


# ---------------------------------------------------------------- texts


def split_lines(body: str) -> list[str]:
    for brk in ("\r\n", "\n", "\r"):
        if body.endswith(brk):
            body = body[: -len(brk)]
            break
    return re.split(r"\r\n|\n|\r", body)


def strip(body: str | None, starts=START_MARKERS, ends=END_MARKERS) -> str | None:
    if body is None:
        return None
    lines = split_lines(body)
    first = next((i for i, ln in enumerate(lines) if ln.startswith(starts)), None)
    if first is None:
        return ""
    kept = []
    for ln in lines[first + 1:]:
        if ln.startswith(ends):
            break
        kept.append(ln)
    return " ".join(kept)


def split_words(text: str | None):
    if text is None:
        return None
    pieces = re.split(r"[^A-Za-z0-9_]+", text)
    while pieces and pieces[-1] == "" and len(pieces) > 1:
        pieces.pop()
    if text != "" and pieces == [""]:
        return []
    return [p.lower() for p in pieces]


def terms(text: str | None) -> list[str]:
    words = split_words(text) or []
    return [w for w in words if w not in STOP]


def chosen_downloads(tables_dir: str) -> dict:
    good = {}
    latest_any = {}
    for r in rows(tables_dir, "book_files"):
        key = (r["fetched_at"], r["file_id"])
        if r["url"] not in latest_any or key > latest_any[r["url"]][0]:
            latest_any[r["url"]] = (key, r["error"])
        if r["http_status"] == 200 and r["body"] is not None:
            if r["url"] not in good or key > good[r["url"]][0]:
                good[r["url"]] = (key, r["body"])
    return {"good": good, "latest": latest_any}


def documents(tables_dir: str) -> list[dict]:
    files = chosen_downloads(tables_dir)
    out = []
    for e in catalog_entries(tables_dir):
        d = dict(e)
        if e["url"] in files["good"]:
            body = files["good"][e["url"]][1]
            d.update(text=strip(body), error=None, n_bytes=len(body.encode("utf-8")))
        else:
            d.update(text=None, n_bytes=None,
                     error=files["latest"][e["url"]][1] if e["url"] in files["latest"] else "not downloaded")
        out.append(d)
    return out


# ---------------------------------------------------------------- TF-IDF and search


def tfidf(docs: dict, k: int = 500) -> dict:
    """docs: key -> term list.  Returns key -> [(term, score, rank)] (top k)."""
    n = len(docs)
    df = Counter()
    for ts in docs.values():
        df.update(set(ts))
    out = {}
    for key, ts in docs.items():
        if not ts:
            continue
        counts = Counter(ts)
        scored = [(t, c / len(ts) * math.log(n / (1 + df[t]))) for t, c in counts.items()]
        scored.sort(key=lambda x: (-x[1], x[0]))
        out[key] = [(t, s, i + 1) for i, (t, s) in enumerate(scored[:k])]
    return out


def within_groups(docs: list[dict], k: int = 500) -> dict:
    by_shelf = defaultdict(dict)
    for d in docs:
        by_shelf[d["shelf"]][(d["shelf"], d["pos"], d["book_id"])] = terms(d["text"])
    out = {}
    for shelf_docs in by_shelf.values():
        out.update(tfidf(shelf_docs, k))
    return out


def across_groups(docs: list[dict], k: int = 500) -> dict:
    by_shelf = defaultdict(list)
    for d in sorted(docs, key=lambda d: (d["shelf"], d["pos"])):
        by_shelf[d["shelf"]].extend(terms(d["text"]))
    return tfidf(dict(by_shelf), k)


def score(vector: list, query: str) -> float:
    weights = {t: s for t, s, _ in vector}
    return sum(weights.get(t, 0.0) for t in terms(query))


# ---------------------------------------------------------------- packing


def pack(weights: list, capacity=None, max_bins=None) -> list[int]:
    if not weights:
        return []
    cap = weights[0] if capacity is None else capacity
    loads = [0]
    out = []
    for w in weights:
        for b, load in enumerate(loads):
            if load + w <= cap:
                break
        else:
            if max_bins is None or len(loads) < max_bins:
                loads.append(0)
                b = len(loads) - 1
            else:
                least = min(loads)
                b = max(i for i, x in enumerate(loads) if x == least)
        loads[b] += w
        out.append(b)
    return out


def mirror_url(book_id: int, suffix: str) -> str:
    s = str(book_id)
    path = "0" if book_id < 10 else "/".join(s[:-1])
    return f"{MIRROR}/{path}/{s}/{s}{suffix}"
