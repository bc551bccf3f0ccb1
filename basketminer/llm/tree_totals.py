"""Sums over all subtrees of a very large tree, by parallel tree contraction.

Each round rakes the leaves, which hand their totals to their parents, and
compresses chains: of nodes with a single child about every second one is taken out,
its sum being kept on the way from its child to its parent. So the number of rounds
grows with the logarithm of the tree's size, also where it is one long chain. Then the
nodes taken out are put back, last ones first, and get their totals from their child's.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketminer.runtime import materialize, materialize_sized


def subtree_totals(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """``node`` and, for each of the values, its sum over the node and everything below it.

    ``tree`` has ``node`` (unique, any type that can be joined), ``up`` (the
    parent, null for the root), ``depth`` (0 for the root), ``n`` (number of
    children) and the values, which are whole numbers without nulls.
    """
    above = {v: f"{v}_above" for v in values}
    alive = materialize_sized(tree.select("node", "up", "depth", "n", *(F.col(v).cast("long").alias(v) for v in values),
                                          *(F.lit(0).cast("long").alias(a) for a in above.values())))
    places = max(int(alive.df.agg(F.max("depth")).first()[0] or 0).bit_length(), 1)
    leaves, taken = [], []
    while not alive.empty:
        raked = alive.df.where("n = 0")
        leaves.append(raked.select("node", *values))
        given = raked.groupBy(F.col("up").alias("node")).agg(
            F.count(F.lit(1)).alias("_n"), *(F.sum(F.col(v) + F.col(a)).alias(f"_{v}") for v, a in above.items()))
        inner = alive.df.where("n > 0").join(given, "node", "left").select(
            "node", "up", "depth", (F.col("n") - F.coalesce("_n", F.lit(0))).alias("n"),
            *((F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values), *above.values())
        # A node with one child goes if its depth has this round's binary digit and its child's hasn't, or the child
        # stays anyway. So no two neighbours go, and a chain of consecutive depths is halved.
        digit = F.shiftright("depth", len(taken) % places).bitwiseAND(F.lit(1)) == 1
        inner = materialize(inner.withColumn("one", F.col("up").isNotNull() & (F.col("n") == 1) & digit))
        child = inner.groupBy(F.col("up").alias("node")).agg(
            F.min("node").alias("child"), F.max("one").alias("_one"), *(F.sum(a).alias(f"_{a}") for a in above.values()))
        gone = materialize(inner.where("one").join(child, "node").where("NOT _one").select(
            "node", "up", "child", *((F.col(v) + F.col(f"_{a}")).alias(v) for v, a in above.items()),
            *((F.col(v) + F.col(a) + F.col(f"_{a}")).alias(a) for v, a in above.items())))
        taken.append(gone.select("node", "child", *values))
        moved = gone.select(F.col("child").alias("node"), F.col("up").alias("_up"), *(F.col(a).alias(f"_{a}") for a in above.values()))
        left = inner.join(gone.select("node"), "node", "left_anti").join(moved, "node", "left")
        alive = materialize_sized(left.select("node", F.coalesce("_up", "up").alias("up"), "depth", "n", *values,
                                              *(F.coalesce(f"_{a}", a).alias(a) for a in above.values())))
    known = [] if leaves else [alive.df.select("node", *values)]
    for ended, gone in zip(reversed(leaves), reversed(taken)):
        if known:
            below = reduce(DataFrame.union, known).select(F.col("node").alias("child"), *(F.col(v).alias(f"_{v}") for v in values))
            known.append(materialize(gone.join(below, "child").select("node", *((F.col(v) + F.col(f"_{v}")).alias(v) for v in values))))
        known.append(ended)
    return reduce(DataFrame.union, known)
