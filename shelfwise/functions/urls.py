"""Column expressions for wiki and mirror URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIKI_BASE = "https://library.example.org"
MIRROR_ROOT = "http://mirror.example.net"
# Mirror file suffixes in the order they are tried (priority 1, 2, 3).
MIRROR_SUFFIXES: tuple[str, ...] = (".txt", "-8.txt", "-0.txt")


def mirror_path(book_id: Column) -> Column:
    """The id's digits but the last, joined by '/', or '0' for ids below 10 (17775 -> '1/7/7/7')."""
    digits = book_id.cast("string")
    head = digits.substr(F.lit(1), F.length(digits) - 1)
    return F.when(book_id < 10, F.lit("0")).otherwise(F.regexp_replace(head, r"(?<=.)(?=.)", "/"))


def mirror_url(book_id: Column, suffix: Column, root: str = MIRROR_ROOT) -> Column:
    """``{root}/{path}/{id}/{id}{suffix}``."""
    ident = book_id.cast("string")
    return F.concat_ws("/", F.lit(root), mirror_path(book_id), ident, F.concat(ident, suffix))


def absolute(href: Column, base: str = WIKI_BASE) -> Column:
    """A relative wiki link made absolute by plain concatenation (no decoding or normalising)."""
    return F.concat(F.lit(base), href)
