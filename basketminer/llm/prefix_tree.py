"""The tree of shared conversation beginnings: what can be computed once for many conversations.

Every distinct sequence of first turns is a node; the root is the empty one. A node is
told by a 128-bit hash of its turns' places, roles and texts, which a running sum over
each conversation gives, so texts are never moved. What lies below a node is added up
by tree contraction, however deep the tree is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketminer.llm.text_rows import map_batches
from basketminer.llm.tree_totals import subtree_totals
from basketminer.runtime import materialize

ROOT = "named_struct('a', 0L, 'b', 0L)"


def beginnings(turns: DataFrame) -> DataFrame:
    """One row per turn: conv_id, depth, node, up (the node without this turn), size (bytes of its text), last."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        F.octet_length(text).cast("long").alias("size"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = said.withColumn("depth", F.row_number().over(order).cast("long")).select(
        "conv_id", "depth", "size", F.xxhash64("depth", "a").alias("a"), F.xxhash64("depth", "b").alias("b"))
    so_far = Window.partitionBy("conv_id").orderBy("depth")
    summed = placed.select("*", F.bit_xor("a").over(so_far).alias("to_a"), F.bit_xor("b").over(so_far).alias("to_b"),
                           F.lead("depth").over(so_far).isNull().alias("last"))
    node = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    return summed.select("conv_id", "depth", node(F.col("to_a"), F.col("to_b")).alias("node"),
                         node(F.col("to_a").bitwiseXOR(F.col("a")), F.col("to_b").bitwiseXOR(F.col("b"))).alias("up"), "size", "last")


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of its conversations' ids (node, conv_id), ascending and joined by commas.

    The ids stream by in order, so a node at which very many conversations end needs no more memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (a, b), ids in groupby(rows, key=lambda row: row[:2]):
            total = sha256(str(next(ids)[2]).encode())
            for row in ids:
                total.update(f",{row[2]}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([a]), pa.array([b]), pa.array([total.hexdigest()])], ["a", "b", "ends_sha256"])

    rows = ends.select("node.a", "node.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return map_batches(rows, run, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256.

    ``turns`` has conv_id, turn, role and text; turns are taken by number, null
    first, equal numbers in a fixed order. Null roles and texts are empty. Turns
    without a conv_id are left out. ``conversations`` (conv_id) adds those
    without turns. ``conv_id`` is the smallest conversation that begins with
    the node's turns, ``n_convs`` counts them. ``saved_tokens`` adds up, over
    the node and all below it, the bytes of the last text times all
    conversations but one. ``ends_sha256`` stands for the conversations that
    end there. Without any conversation there is no node. Other columns are
    not read.
    """
    rows = materialize(beginnings(turns))
    ids = rows.where("depth = 1").select("conv_id")
    if conversations is not None:
        turnless = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(ids, "conv_id", "left_anti")
        turnless = materialize(turnless)
        ids = ids.union(turnless)
    at_root = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), F.expr(ROOT).alias("node"),
                         F.expr("CAST(NULL AS STRUCT<a: BIGINT, b: BIGINT>)").alias("up"), F.lit(0).cast("long").alias("size"))
    members = rows.drop("last").union(at_root)
    nodes = materialize(members.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("up").alias("up"),
        F.count(F.lit(1)).alias("n_convs"), F.min("size").alias("size")))
    children = nodes.groupBy(F.col("up").alias("node")).agg(F.count(F.lit(1)).alias("n"))
    tree = materialize(nodes.join(children, "node", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long")))
    totals = subtree_totals(tree.select("node", "up", "depth", "n", F.when(F.col("n") == 0, 1).otherwise(0).alias("n_leaves"),
                                        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    ends = rows.where("last").select("node", "conv_id")
    if conversations is not None:
        ends = ends.union(turnless.select(F.expr(ROOT).alias("node"), "conv_id"))
    parents = tree.where("n > 0").select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    found = tree.join(totals, "node").join(end_digests(ends), "node", "left").join(parents, "up", "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", F.col("n").alias("n_children"), "n_leaves",
                        "saved_tokens", F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
