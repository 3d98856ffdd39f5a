"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every ``a`` and ``b`` of ``edges``; a component is named by its smallest id.

    Each round links the neighbours of every node to the smallest of them,
    first those above it, then those below it, until every node hangs directly
    on the smallest of its component. The rounds grow with the logarithm of the
    longest chain. Each is stored, so a lost task repeats little.
    """

    def downward(df: DataFrame) -> DataFrame:
        return df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def mark(df: DataFrame) -> tuple:
        return tuple(df.select(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    now = stored(downward(edges), "edges")
    before, after = None, mark(now)
    while before != after:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("m"))
        below = up.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = stored(downward(below.unionByName(lowest.select("a", F.col("m").alias("b")))), "edges")
        before, after = after, mark(now)
    stars = now.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionByName(now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
