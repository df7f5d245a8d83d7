"""Column expressions for book text: boilerplate stripping, tokenising, terms.

All of them are built-in Spark expressions, evaluated on the executors with
no Python worker.  The hot paths (stripping, word splitting, term counting)
use regex positions, ``translate`` and ``explode`` plus row filters, which
stay inside whole-stage code generation; lambdas over arrays are used only
where an ordered array is the result itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lines that open the body of a book file (matched as case-sensitive prefixes).
START_MARKERS: tuple[str, ...] = (
    "*** BEGIN OF THE OPEN SHELF EBOOK",
    "*** BEGIN OF THIS OPEN SHELF EBOOK",
    "Produced by",
    "E-text prepared by",
    "Transcribed by",
)

# Lines that close the body of a book file (matched as case-sensitive prefixes;
# the leading space of the last one is significant).
END_MARKERS: tuple[str, ...] = (
    "*** END OF THE OPEN SHELF EBOOK",
    "*** END OF THIS OPEN SHELF EBOOK",
    "End of the Open Shelf",
    " End of this Open Shelf",
)

# Words dropped from term lists: the empty piece and these nineteen words.
STOP_WORDS: tuple[str, ...] = (
    "a", "all", "and", "any", "are", "for", "in", "is", "it", "of",
    "on", "or", "our", "so", "that", "the", "this", "to", "we",
)

# A run of characters that are not ASCII letters, ASCII digits or '_'.  Java's \W is
# ASCII-only (no UNICODE_CHARACTER_CLASS flag), so it is exactly [^A-Za-z0-9_], and its
# predefined class splits several times faster than the spelled-out negated class.
NON_WORD = r"\W+"

# Any line break: CRLF, LF or CR.
LINE_BREAK = "\r\n|\n|\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_final_break(text: Column) -> Column:
    """Remove one line break at the very end of the text (``\\z``: not before a final terminator)."""
    return F.regexp_replace(text, f"(?:{LINE_BREAK})\\z", "")


def line_start_pattern(markers: Sequence[str]) -> str:
    """Regex matching, at the start of any line, a line that starts with one of ``markers``.

    A line starts at the beginning of the text or right after CR or LF; the
    markers are matched literally and case-sensitively.
    """
    quoted = "|".join(f"\\Q{m}\\E" for m in markers)
    return f"(?:^|(?<=[\\r\\n]))(?:{quoted})"


def add_stripped(df: DataFrame, text_col: str, out_col: str = "text",
                 start_markers: Sequence[str] = START_MARKERS, end_markers: Sequence[str] = END_MARKERS,
                 flags: bool = False) -> DataFrame:
    """Add ``out_col``: the lines after the first start-marker line, up to the next end-marker line.

    The kept lines are joined with single spaces (empty lines included, so
    spaces can double).  Without a start-marker line the result is ''; without
    a later end-marker line the text runs to the last line.  Null stays null.

    Works with regex groups over the whole text, so it never builds an array
    of lines, and never with positions, which the JVM's regex counts in UTF-16
    units.  Each intermediate value is its own column: Catalyst does not
    merge projections that would repeat an expensive expression, so every
    regex runs once per row.  With ``flags`` the columns ``has_start_marker``
    and ``has_end_marker`` (an end-marker line after the start line) are kept.
    """
    start, end = line_start_pattern(start_markers), line_start_pattern(end_markers)
    staged = (
        df.withColumn("_sb_body", drop_final_break(F.col(text_col)))
        .withColumn("_sb_start", F.col("_sb_body").rlike(start))
        .withColumn("_sb_after", F.when(
            F.col("_sb_start"), F.regexp_extract("_sb_body", f"(?s){start}[^\\r\\n]*(?:{LINE_BREAK})(.*)\\z", 1)))
        .withColumn("_sb_end", F.col("_sb_after").rlike(end))
    )
    after = F.col("_sb_after")
    kept = F.when(F.col("_sb_end"), drop_final_break(F.regexp_replace(after, f"(?s){end}.*\\z", ""))).otherwise(after)
    result = (
        F.when(F.col("_sb_body").isNull(), F.lit(None).cast("string"))
        .when(~F.col("_sb_start"), F.lit(""))
        .otherwise(F.regexp_replace(kept, LINE_BREAK, " "))
    )
    out = staged.withColumn(out_col, result)
    if flags:
        out = out.withColumn("has_start_marker", F.col("_sb_start")).withColumn(
            "has_end_marker", F.coalesce("_sb_end", F.lit(False)))
    return out.drop("_sb_body", "_sb_start", "_sb_after", "_sb_end")


# ASCII upper- and lower-case letters, for lower-casing without touching other characters.
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column | str) -> Column:
    """Lower-case ASCII letters only.

    Words consist of ASCII characters alone, so lower-casing ASCII before
    splitting gives the same words as splitting first and lower-casing each
    word, while other characters (separators) stay as they are.
    """
    return F.translate(_col(text), _UPPER, _LOWER)


def split_words(text: Column | str) -> Column:
    """Lower-cased pieces of text between runs of non-word characters.

    Splitting follows the usual regex-split rules: a leading empty piece is
    kept, trailing empty pieces are dropped, the empty text gives one empty
    piece and null gives null.  Only ASCII letters, digits and '_' are word
    characters, so accented and non-Latin letters separate words.
    """
    text = _col(text)
    trimmed = F.regexp_replace(ascii_lower(text), f"{NON_WORD}\\z", "")
    return (
        F.when(text.isNull(), F.lit(None))
        .when(text == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, NON_WORD, -1))
    )


def is_term(word: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """A word is a term when it is not empty and not a stop word."""
    return (word != "") & ~word.isin(list(stop_words))


def terms(text: Column | str, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Words of ``text`` without stop words and empty pieces, in order with repeats.

    Null text gives an empty array, so every document has a term list.
    """
    pieces = F.split(ascii_lower(_col(text)), NON_WORD, -1)
    kept = F.filter(pieces, lambda w: is_term(w, stop_words))
    return F.coalesce(kept, F.array().cast("array<string>"))


def exploded_terms(text: Column | str) -> Column:
    """Generator of the text's words, to be filtered with ``is_term``: one row per word.

    Exploding and then filtering rows keeps term extraction inside generated
    code, unlike filtering an array with a lambda.
    """
    return F.explode(F.split(ascii_lower(_col(text)), NON_WORD, -1))


def normalize_query(query: Column | str) -> Column:
    """Lower-case a query, trim white space and collapse inner runs to one space."""
    query = _col(query)
    return F.regexp_replace(F.regexp_replace(F.lower(query), r"(?U)^\s+|\s+\z", ""), r"(?U)\s+", " ")


def utf8_length(text: Column | str) -> Column:
    """Length of the text in UTF-8 bytes."""
    return F.octet_length(_col(text)).cast("bigint")
