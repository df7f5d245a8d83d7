"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import written


def components(links: DataFrame) -> DataFrame:
    """(class, component) for every end of the links (a, b), two long columns.

    Each round every node takes the smallest neighbour (or itself) as parent,
    and links are moved to the parents; nodes that are nobody's parent drop
    out.  When no link is left, the parents of all rounds are followed from
    the last round back.  With keys that are hashes a round drops a constant
    share of the nodes.
    """
    rounds = []
    left = links
    while not left.isEmpty():
        ends = left.select("a", "b").union(left.select("b", "a"))
        parent = written(ends.groupBy(F.col("a").alias("class")).agg(F.least(F.first("a"), F.min("b")).alias("component")), "parents")
        rounds.append(parent)
        left = written(left.join(parent.toDF("a", "pa"), "a").join(parent.toDF("b", "pb"), "b")
                       .where("pa <> pb").select(F.col("pa").alias("a"), F.col("pb").alias("b")).distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("class"), F.col("b").alias("component")).limit(0)
    found = rounds.pop()
    while rounds:
        later = found.toDF("component", "last")
        found = written(rounds.pop().join(later, "component", "left")
                        .select("class", F.coalesce("last", "component").alias("component")), "components")
    return found
