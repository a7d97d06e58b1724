"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.session import WrittenTables


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) where label is the lowest node of the node's component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) over an
    undirected edge list ``(a, b)`` until nothing changes; O(log² n) rounds, so
    long chains finish. Nodes may be of any type that can be ordered. Each
    round's edges are written to the shared checkpoint folder and replace the
    round before; only a two-number digest of them reaches the driver.
    """
    tables = WrittenTables(edges.sparkSession, "components")

    def neat(df: DataFrame) -> DataFrame:
        return df.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()

    def both_ways(df: DataFrame) -> DataFrame:
        return df.select(F.col("a").alias("v"), F.col("b").alias("u")).unionByName(
            df.select(F.col("b").alias("v"), F.col("a").alias("u")))

    def digest(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    def with_least(near: DataFrame) -> DataFrame:
        # Dealing the minima out anew leaves a plain shuffle on both sides of the join, so that
        # adaptive execution can split the rows of a node with very many neighbours.
        least = near.groupBy("v").agg(F.min("u").alias("m")).repartition("m", "v")
        return near.join(least, "v")

    now = tables.write(neat(edges))
    seen = digest(now)
    while seen[0]:
        # Large star: link every larger neighbour u of v to the least of v and its neighbours, which is below u.
        large = with_least(both_ways(now)).where("u > v").select(F.least("v", "m").alias("a"), F.col("u").alias("b"))
        # Small star: link v and its smaller neighbours to the least of them; (a, b) has a < b.
        small = with_least(large.select(F.col("b").alias("v"), F.col("a").alias("u")))
        after = tables.write(neat(small.select(F.col("u").alias("a"), F.col("m").alias("b")).unionByName(
            small.select(F.col("v").alias("a"), F.col("m").alias("b")))))
        tables.drop_all_but_last()
        now, before, seen = after, seen, digest(after)
        if seen == before:
            break
    near = both_ways(now)
    return near.groupBy(F.col("v").alias("node")).agg(F.least(F.min("u"), F.first("v")).alias("label"))
