"""Reader for the shipped shelf catalog: one text line per shelf.

Two layouts are shipped, both in a Lisp-like data notation:

* manifest: ``["SHELF" {:ebooks ([[ID "title"] "URL"] ...), :size N}]``
* ids:      ``["SHELF" (ID ID ...)]``

Lines are parsed with JVM regular expressions (no Python worker).  A line is
checked as a whole: the header pattern must match the entire line, and the
entry list must consist of nothing but well-formed entries, so a truncated
or garbled line yields no rows and lands in the quarantine output instead.
When several lines name the same shelf, the line with the greatest
``line_id`` wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MANIFEST_PREFIX = "ebook_manifest/"
IDS_PREFIX = "shelf_ids/"

# Separators between items: white space, and commas, which the notation treats as white space.
_WS = r"[\s,]"
# A double-quoted string with backslash escapes (possessive, so no backtracking blow-up).
STRING = r'"(?:[^"\\]++|\\.)*+"'
# Maps that may stand inside each other in one title, a markup node taking two levels per tag;
# a line with deeper ones is quarantined.
NODE_DEPTH = 32


def _nested_maps(plain: str, string: str, possessive: str) -> str:
    """Pattern of a map whose braces balance; it grows by one map per level."""
    node = ""
    for _ in range(NODE_DEPTH):
        node = rf"\{{(?:{plain}|{string}{node and '|' + node})*{possessive}\}}"
    return node


# A markup node such as {:tag :i, :attrs {:class "x"}, :content ("...")}.
NODE = _nested_maps(r'[^{}"]++', STRING, "+")
# One manifest entry: [[ID TITLE] URL]; groups: 1 id, 2 title (string or node), 3 url string.
ENTRY = (
    rf"\[{_WS}*\[{_WS}*(\d+){_WS}*({STRING}|{NODE}){_WS}*\]{_WS}*({STRING}){_WS}*\]"
)
# A whole manifest line; groups: 1 shelf string, 2 the entry list, 3 :size.
MANIFEST_LINE = (
    rf"(?s)^{_WS}*\[{_WS}*({STRING}){_WS}*\{{{_WS}*:ebooks{_WS}*\((.*)\){_WS}*"
    rf":size{_WS}+(\d+){_WS}*\}}{_WS}*\]{_WS}*$"
)
# A whole ids line; groups: 1 shelf string, 2 the id list.
IDS_LINE = rf"(?s)^{_WS}*\[{_WS}*({STRING}){_WS}*\(([\s,0-9]*)\){_WS}*\]{_WS}*$"
# First string inside a node's :content list.
NODE_TITLE = rf"(?s):content{_WS}*\([^\"]*?({STRING})"

_ENTRY_SEPARATORS_ONLY = rf"^{_WS}*$"


def decode_string(quoted: Column) -> Column:
    """Decode a double-quoted literal: strip the quotes, undo \\" \\\\ and \\n escapes."""
    inner = F.regexp_extract(quoted, r'(?s)^"(.*)"$', 1)
    # An escaped backslash is parked on NUL first so that "\\n" is not read as a line break.
    parked = F.replace(inner, F.lit("\\\\"), F.lit("\u0000"))
    unquoted = F.replace(parked, F.lit('\\"'), F.lit('"'))
    newlines = F.replace(unquoted, F.lit("\\n"), F.lit("\n"))
    return F.when(quoted.isNull() | (quoted == ""), F.lit(None)).otherwise(
        F.replace(newlines, F.lit("\u0000"), F.lit("\\"))
    )


def title_of(raw: Column) -> Column:
    """A title is a string, or a node whose title is the first string of its content."""
    node_string = F.regexp_extract(F.regexp_replace(raw, rf":attrs{_WS}*{NODE}", ""), NODE_TITLE, 1)
    return F.when(raw.startswith('"'), decode_string(raw)).otherwise(decode_string(node_string))


def id_matches_url(book_id: Column, url: Column) -> Column:
    """True when the URL's last two path segments are ID and ID + .txt, -8.txt or -0.txt."""
    folder = F.regexp_extract(url, r"([^/]*)/([^/]*)$", 1)
    file_name = F.regexp_extract(url, r"([^/]*)/([^/]*)$", 2)
    ident = book_id.cast("string")
    suffixed = (
        (file_name == F.concat(ident, F.lit(".txt")))
        | (file_name == F.concat(ident, F.lit("-8.txt")))
        | (file_name == F.concat(ident, F.lit("-0.txt")))
    )
    return F.coalesce((folder == ident) & suffixed, F.lit(False))


def _manifest_candidates(lines: DataFrame) -> DataFrame:
    """Every manifest-layout line with its header split out and the reason it fails to parse, if any."""
    manifest = lines.filter(F.col("source_file").startswith(MANIFEST_PREFIX))
    split = manifest.select(
        "line_id",
        "source_file",
        F.regexp_extract("line", MANIFEST_LINE, 1).alias("shelf_raw"),
        F.regexp_extract("line", MANIFEST_LINE, 2).alias("body"),
        F.regexp_extract("line", MANIFEST_LINE, 3).alias("size_raw"),
    )
    header_ok = F.col("size_raw") != ""
    body_ok = F.regexp_replace("body", ENTRY, "").rlike(_ENTRY_SEPARATORS_ONLY)
    ids = F.regexp_extract_all("body", F.lit(ENTRY), 1)
    ids_ok = F.forall(ids, lambda i: i.try_cast("bigint").isNotNull())
    size_ok = F.col("size_raw").try_cast("bigint").isNotNull()
    reason = (
        F.when(~header_ok, F.lit("line does not match the manifest layout"))
        .when(~body_ok, F.lit("entry list is malformed"))
        .when(~(ids_ok & size_ok), F.lit("number out of 64-bit range"))
    )
    return split.withColumn("reason", reason)


def parse_manifest_shelves(lines: DataFrame) -> DataFrame:
    """One row per shelf of a parsed manifest line (the greatest line_id per shelf).

    Columns: shelf, line_id, source_file, shelf_bytes, ids, titles, urls
    (the last three are parallel arrays of raw entry parts).  Shelves with an
    empty entry list are kept.
    """
    parsed = _manifest_candidates(lines).filter(F.col("reason").isNull()).select(
        decode_string(F.col("shelf_raw")).alias("shelf"),
        "line_id",
        "source_file",
        "body",
        F.col("size_raw").cast("bigint").alias("shelf_bytes"),
    )
    # The winning line is picked on (shelf, line_id) keys alone; that key table has one row per
    # shelf, so AQE can broadcast it and the semi-join keeps the lines where they were read.
    winners = parsed.groupBy("shelf").agg(F.max("line_id").alias("line_id"))
    chosen = parsed.join(winners, ["shelf", "line_id"], "left_semi")
    return chosen.select(
        "shelf",
        "line_id",
        "source_file",
        "shelf_bytes",
        F.regexp_extract_all("body", F.lit(ENTRY), 1).alias("ids"),
        F.regexp_extract_all("body", F.lit(ENTRY), 2).alias("titles"),
        F.regexp_extract_all("body", F.lit(ENTRY), 3).alias("urls"),
    )


def catalog_shelves(lines: DataFrame) -> DataFrame:
    """Per parsed manifest shelf: shelf, source_file, n_books (entries, repeats included), n_bytes (:size)."""
    return parse_manifest_shelves(lines).select(
        "shelf",
        "source_file",
        F.size("ids").cast("bigint").alias("n_books"),
        F.col("shelf_bytes").alias("n_bytes"),
    )


def catalog_entries(lines: DataFrame) -> DataFrame:
    """One row per manifest entry: shelf, pos, book_id, title, url, shelf_bytes, id_matches_url."""
    shelves = parse_manifest_shelves(lines)
    exploded = shelves.select(
        "shelf",
        "shelf_bytes",
        F.posexplode(F.arrays_zip("ids", "titles", "urls")).alias("pos", "entry"),
    )
    book_id = F.col("entry.ids").cast("bigint")
    url = decode_string(F.col("entry.urls"))
    return exploded.select(
        "shelf",
        F.col("pos").cast("int").alias("pos"),
        book_id.alias("book_id"),
        title_of(F.col("entry.titles")).alias("title"),
        url.alias("url"),
        "shelf_bytes",
        id_matches_url(book_id, url).alias("id_matches_url"),
    )


def manifest_quarantine(lines: DataFrame) -> DataFrame:
    """Manifest-layout lines that do not parse: line_id, source_file, line, reason."""
    bad = _manifest_candidates(lines).filter(F.col("reason").isNotNull()).select("line_id", "reason")
    return lines.join(bad, "line_id", "inner").select("line_id", "source_file", "line", "reason")


def _ids_candidates(lines: DataFrame) -> DataFrame:
    ids_lines = lines.filter(F.col("source_file").startswith(IDS_PREFIX))
    split = ids_lines.select(
        "line_id",
        "source_file",
        F.regexp_extract("line", IDS_LINE, 1).alias("shelf_raw"),
        F.regexp_extract("line", IDS_LINE, 2).alias("body"),
        F.col("line").rlike(IDS_LINE).alias("header_ok"),
    )
    ids = F.filter(F.split(F.trim(F.regexp_replace("body", r"[\s,]+", " ")), " ", -1), lambda s: s != "")
    ids_ok = F.forall(ids, lambda i: i.try_cast("bigint").isNotNull())
    reason = (
        F.when(~F.col("header_ok"), F.lit("line does not match the ids layout"))
        .when(~ids_ok, F.lit("number out of 64-bit range"))
    )
    return split.withColumn("ids", ids).withColumn("reason", reason)


def catalog_ids(lines: DataFrame) -> DataFrame:
    """One row per id of a parsed ids-layout line: shelf, pos, book_id.

    The greatest line_id wins when several lines name one shelf; an empty
    list gives no rows.
    """
    parsed = _ids_candidates(lines).filter(F.col("reason").isNull()).select(
        decode_string(F.col("shelf_raw")).alias("shelf"), "line_id", "ids"
    )
    winners = parsed.groupBy("shelf").agg(F.max("line_id").alias("line_id"))
    chosen = parsed.join(winners, ["shelf", "line_id"], "left_semi")
    return chosen.select("shelf", F.posexplode("ids").alias("pos", "id")).select(
        "shelf", F.col("pos").cast("int").alias("pos"), F.col("id").cast("bigint").alias("book_id")
    )


def ids_shelves(lines: DataFrame) -> DataFrame:
    """One row per shelf of a parsed ids-layout line, with its number of listed ids."""
    parsed = _ids_candidates(lines).filter(F.col("reason").isNull()).select(
        decode_string(F.col("shelf_raw")).alias("shelf"), "line_id", F.size("ids").cast("bigint").alias("n_listed")
    )
    winners = parsed.groupBy("shelf").agg(F.max("line_id").alias("line_id"))
    return parsed.join(winners, ["shelf", "line_id"], "left_semi").select("shelf", "n_listed")


def ids_quarantine(lines: DataFrame) -> DataFrame:
    """Ids-layout lines that do not parse: line_id, source_file, line, reason."""
    bad = _ids_candidates(lines).filter(F.col("reason").isNotNull()).select("line_id", "reason")
    return lines.join(bad, "line_id", "inner").select("line_id", "source_file", "line", "reason")


# Reference SQL (DuckDB, RE2 regular expressions) for the catalog readers, over a
# view named catalog_lines.  Used to cross-check the Spark readers.
_SQL_STRING = r'"(?:[^"\\]|\\.)*"'
_SQL_NODE = r'\{(?:[^{}"]|' + _SQL_STRING + r'|\{(?:[^{}"]|' + _SQL_STRING + r')*\})*\}'  # two levels, as the shipped lines have
_SQL_ENTRY = (r'\[[\s,]*\[[\s,]*(\d+)[\s,]*(' + _SQL_STRING + '|' + _SQL_NODE + r')[\s,]*\][\s,]*('
              + _SQL_STRING + r')[\s,]*\]')
_SQL_MANIFEST_LINE = (r'(?s)^[\s,]*\[[\s,]*(' + _SQL_STRING + r')[\s,]*\{[\s,]*:ebooks[\s,]*\((.*)\)[\s,]*'
                      r':size[\s,]+(\d+)[\s,]*\}[\s,]*\][\s,]*$')
_SQL_IDS_LINE = r'(?s)^[\s,]*\[[\s,]*(' + _SQL_STRING + r')[\s,]*\(([\s,0-9]*)\)[\s,]*\][\s,]*$'


def _sql_decode(expr: str) -> str:
    inner = f"regexp_extract({expr}, '(?s)^\"(.*)\"$', 1)"
    return (f"CASE WHEN {expr} IS NULL OR {expr} = '' THEN NULL ELSE "
            f"replace(replace(replace(replace({inner}, '\\\\', chr(0)), '\\\"', '\"'), '\\n', chr(10)), chr(0), '\\') END")


# Parsed manifest shelves: shelf, line_id, source_file, shelf_bytes, ids, titles, urls (lists).
MANIFEST_SHELVES_SQL = f"""
SELECT shelf, line_id, source_file, shelf_bytes, ids, titles, urls FROM (
  SELECT *, row_number() OVER (PARTITION BY shelf ORDER BY line_id DESC) AS rn FROM (
    SELECT line_id, source_file,
           {_sql_decode("p.shelf_raw")} AS shelf,
           CAST(p.size_raw AS BIGINT) AS shelf_bytes,
           regexp_extract_all(p.body, '{_SQL_ENTRY}', 1) AS ids,
           regexp_extract_all(p.body, '{_SQL_ENTRY}', 2) AS titles,
           regexp_extract_all(p.body, '{_SQL_ENTRY}', 3) AS urls,
           p.size_raw <> '' AND regexp_full_match(regexp_replace(p.body, '{_SQL_ENTRY}', '', 'g'), '[\\s,]*')
             AND TRY_CAST(p.size_raw AS BIGINT) IS NOT NULL AS ok
    FROM (SELECT line_id, source_file,
                 regexp_extract(line, '{_SQL_MANIFEST_LINE}', ['shelf_raw', 'body', 'size_raw']) AS p
          FROM catalog_lines WHERE starts_with(source_file, '{MANIFEST_PREFIX}'))
  ) WHERE ok AND coalesce(list_aggregate(list_transform(ids, lambda x: TRY_CAST(x AS BIGINT) IS NOT NULL), 'bool_and'), true)
) WHERE rn = 1
"""

# One row per manifest entry, as catalog_entries.
MANIFEST_ENTRIES_SQL = f"""
SELECT shelf, CAST(pos AS INTEGER) AS pos, book_id, title, url, shelf_bytes,
       coalesce(regexp_extract(url, '([^/]*)/([^/]*)$', 1) = CAST(book_id AS VARCHAR)
         AND regexp_extract(url, '([^/]*)/([^/]*)$', 2) IN (CAST(book_id AS VARCHAR) || '.txt',
             CAST(book_id AS VARCHAR) || '-8.txt', CAST(book_id AS VARCHAR) || '-0.txt'), false) AS id_matches_url
FROM (
  SELECT shelf, shelf_bytes, i - 1 AS pos, CAST(ids[i] AS BIGINT) AS book_id,
         CASE WHEN starts_with(titles[i], '"') THEN {_sql_decode("titles[i]")}
              ELSE {_sql_decode(f"regexp_extract(titles[i], '(?s):content[\\s,]*\\([^\"]*?({_SQL_STRING})', 1)")} END AS title,
         {_sql_decode("urls[i]")} AS url
  FROM (SELECT *, unnest(range(1, len(ids) + 1)) AS i FROM ({MANIFEST_SHELVES_SQL}))
)
"""

# Parsed manifest shelves with entry counts: shelf, source_file, n_books, n_bytes.
CATALOG_SHELVES_SQL = f"""
SELECT shelf, source_file, CAST(len(ids) AS BIGINT) AS n_books, shelf_bytes AS n_bytes FROM ({MANIFEST_SHELVES_SQL})
"""

# One row per id of a parsed ids-layout line: shelf, pos, book_id.
IDS_ENTRIES_SQL = f"""
SELECT shelf, CAST(i - 1 AS INTEGER) AS pos, CAST(ids[i] AS BIGINT) AS book_id FROM (
  SELECT *, unnest(range(1, len(ids) + 1)) AS i FROM (
    SELECT shelf, ids, row_number() OVER (PARTITION BY shelf ORDER BY line_id DESC) AS rn FROM (
      SELECT line_id, {_sql_decode("p.shelf_raw")} AS shelf, p.ok,
             list_filter(string_split_regex(trim(regexp_replace(p.body, '[\\s,]+', ' ', 'g')), ' '), lambda x: x <> '') AS ids
      FROM (SELECT line_id, struct_insert(regexp_extract(line, '{_SQL_IDS_LINE}', ['shelf_raw', 'body']),
                                          ok := regexp_full_match(line, '{_SQL_IDS_LINE}')) AS p
            FROM catalog_lines WHERE starts_with(source_file, '{IDS_PREFIX}'))
    ) WHERE ok AND coalesce(list_aggregate(list_transform(ids, lambda x: TRY_CAST(x AS BIGINT) IS NOT NULL), 'bool_and'), true)
  ) WHERE rn = 1
)
"""
