"""Connected components of a large graph, as joins and minimums over its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketminer.runtime import materialize_sized


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node that it is connected with) for every node of the edges (a, b).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest neighbour, then its smaller ones. Each is a
    minimum per node and a join, so a node with very many neighbours is
    pre-aggregated and its rows can be split over tasks. The number of steps
    grows with the logarithm of the graph's size.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, before = materialize_sized(edges), None
    while True:
        both = now.df.union(now.df.select("b", "a"))
        least = _least_neighbour(both).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = materialize_sized(larger.where("a <> b").distinct()).df
        least = materialize_sized(_least_neighbour(large)).df
        smaller = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        now = materialize_sized(smaller.union(least.select("a", F.col("least").alias("b"))).distinct())
        state = (now.rows, now.df.agg(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()[0])
        if state == before:
            break
        before = state
    roots = now.df.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(now.df.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
