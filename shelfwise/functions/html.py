"""Column expressions for pulling links out of raw HTML with JVM regular expressions.

Wiki pages are HTML, not XML, so an XML parser rejects them.  The anchors
needed here have a simple shape, and regexes over the page string handle
upper-case tags, both quote styles, labels over several lines, markup inside
labels and entities, with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML comments and script elements, removed before anchors are looked for.
COMMENT = r"(?s)<!--.*?-->"
SCRIPT = r"(?is)<script\b[^>]*>.*?</script\s*>"
# An anchor: '<a' followed by white space or '>', its attributes, and its content up to the next </a>.
# The attribute part is possessive, so a malformed tag cannot trigger deep backtracking.
ANCHOR = r"""(?is)<a(?=[\s>])((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>(.*?)</a>"""
# Entities decoded in attribute values and labels, in decoding order ('&amp;' last).
ENTITIES: tuple[tuple[str, str], ...] = (
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&amp;", "&"),
)


def clean_html(html: Column) -> Column:
    """The page without comments and script elements."""
    return F.regexp_replace(F.regexp_replace(html, COMMENT, ""), SCRIPT, "")


def decode_entities(text: Column) -> Column:
    for entity, char in ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def anchors(html: Column) -> Column:
    """Array of every anchor element of the page, in page order."""
    return F.regexp_extract_all(clean_html(html), F.lit(ANCHOR), 0)


def attribute(anchor: Column, name: str) -> Column:
    """Value of attribute ``name`` (case-insensitive, single or double quotes) of the anchor's tag; null when absent."""
    tag = F.regexp_extract(anchor, ANCHOR, 1)
    # Quoted values are stepped over whole, so text inside one is never taken for an attribute.
    pattern = rf"""(?is)^(?:[^"'\s]++|\s(?!{name}\s*=)|"[^"]*+"|'[^']*+')*+\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)')"""
    present = tag.rlike(pattern)
    value = F.concat(F.regexp_extract(tag, pattern, 1), F.regexp_extract(tag, pattern, 2))
    return F.when(present, decode_entities(value))


def _first_element_text(content: Column) -> Column:
    """Text inside the element that ``content`` starts with, to its own closing tag; '' if that is missing."""
    name = F.lower(F.regexp_extract(content, r"^<([A-Za-z][A-Za-z0-9]*)", 1))
    parts = F.regexp_extract_all(content, F.lit(r"(?s)<[^>]*>|[^<]+"), 0)

    def step(state: Column, part: Column) -> Column:
        tag = F.lower(F.regexp_extract(part, r"^</?([A-Za-z][A-Za-z0-9]*)", 1))
        change = F.when(tag != name, 0).when(part.startswith("</"), -1).otherwise(1)
        inside = (state["depth"] > 0) & ~part.startswith("<")
        return F.when(state["closed"], state).otherwise(F.struct(
            (state["depth"] + change).alias("depth"),
            F.concat(state["text"], F.when(inside, part).otherwise("")).alias("text"),
            ((state["depth"] > 0) & (state["depth"] + change == 0)).alias("closed")))

    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"), F.lit(False).alias("closed"))
    return F.aggregate(parts, start, step, lambda state: F.when(state["closed"], state["text"]).otherwise(""))


def label(anchor: Column) -> Column:
    """Text of the anchor's first child node; null for empty content.

    Content that starts with text gives that text up to the first tag;
    content that starts with an element gives the element's text without tags.
    """
    content = F.regexp_extract(anchor, ANCHOR, 2)
    leading_text = F.regexp_extract(content, r"(?s)^([^<]*)", 1)
    value = F.when(content.startswith("<"), _first_element_text(content)).otherwise(leading_text)
    return F.when(content == "", F.lit(None).cast("string")).otherwise(decode_entities(value))
