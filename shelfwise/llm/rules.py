"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores one bit for each
failed rule beside the measurements behind them, so a policy (a set of rules
that a document must pass) is one bitwise test, a new policy needs no second
look at the texts, and the effect of leaving out a rule comes from a count by
bit pattern.  Everything here is built-in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOL = "[#*$%&|<>]"
CAPITAL = "[A-Z]"

#: Rule name -> failure condition over the measurements; a rule's place is its bit.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "capitals": "10 * n_capitals > 4 * word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}

#: Policy version -> the rules a document must pass.
POLICIES: dict[str, tuple[str, ...]] = {
    "minimal-1": ("few_words", "repeated_words"),
    "prose-1": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` names."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines", "failed")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``text`` replaced by its measurements (all long).

    Words are runs without white space.  ``n_repeat_words`` counts the words
    covered by three-word windows that occur twice or more in the text.  Each
    window is one long: its hash above its place, so a plain sort brings equal
    windows together and no row leaves its task.  Null texts measure as empty.
    Columns of ``docs`` that have the name of a measurement are replaced.
    """
    kept = [c for c in docs.columns if c != text and c not in MEASURES]
    body = F.coalesce(F.col(text), F.lit(""))
    spaced = reduce(lambda column, c: F.replace(column, F.lit(c), F.lit(" ")), SPACES[1:], body)
    words = F.array_remove(F.split(spaced, " "), "")
    lines = F.filter(F.split(body, "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counted = docs.select(
        *kept,
        F.regexp_count(body, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.regexp_count(body, F.lit(CAPITAL)).cast("long").alias("n_capitals"),
        lines.alias("_lines"), words.alias("_words"))
    keyed = counted.select(
        *kept, "n_symbols", "n_capitals",
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_words").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.length(F.bin(F.size("_words"))).alias("_bits"),
        F.expr("""if(size(_words) < 3, array(), sort_array(transform(sequence(0, size(_words) - 3), i ->
            shiftleft(xxhash64(_words[i], _words[i + 1], _words[i + 2]), length(bin(size(_words)))) | i)))""")
        .alias("_windows"))
    repeats = keyed.withColumn("_at", F.expr("""sort_array(transform(
        filter(_windows, (x, i) -> (i > 0 and shiftright(x, _bits) = shiftright(_windows[i - 1], _bits))
            or (i + 1 < size(_windows) and shiftright(x, _bits) = shiftright(_windows[i + 1], _bits))),
        x -> x & (shiftleft(1L, _bits) - 1)))"""))
    covered = F.expr("""if(size(_at) = 0, 0L, 3L + aggregate(
        zip_with(slice(_at, 1, size(_at) - 1), slice(_at, 2, size(_at) - 1), (a, b) -> least(3L, b - a)),
        0L, (total, x) -> total + x))""")
    measured = F.struct("n_words", "word_chars", "n_symbols", "n_dup_lines", covered.alias("n_repeat_words"), "n_capitals", "n_lines")
    # A filter on plain columns would be pushed below them and compute them again for every use; it can't pass inline().
    return repeats.select(*kept, F.inline(F.array(measured)))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``measure`` plus ``failed`` (long): bit i is set if rule i of ``RULES`` fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    return measure(docs, text).withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: documents it fails, and those that leaving it out would bring back.

    Counts by bit pattern first, at most one row per pattern and task.
    """
    patterns = (rows.groupBy(F.col("failed").bitwiseAND(F.lit(policy_mask(policy))).alias("pattern"))
                .agg(F.count("*").alias("n")))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"))
                      for rule in POLICIES[policy]])
    hit = F.col("pattern").bitwiseAND(F.col("r.bit"))
    return (patterns.withColumn("r", F.explode(rules)).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(hit != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("pattern") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only")))
