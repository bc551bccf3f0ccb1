"""Numbering rows in a global order without moving all rows to one task.

A window with no partition key sends every row to a single task. Instead the
table is range-partitioned and sorted by Spark, each row is tagged with its
partition and its place inside it, and the partition sizes (one small row per
partition) give each partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketminer.runtime import materialize


def with_global_rank(df: DataFrame, order: Sequence[Column | str], rank_col: str = "rank") -> DataFrame:
    """Adds ``rank_col``: 1, 2, ... in the given order (ties get distinct numbers)."""
    tagged = materialize(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id puts the partition index in the upper bits
    # and the row's position within the partition in the lower 33 bits.
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    # One row per partition: bounded by the partition count, not the data.
    ranked = tagged.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank_col, (F.col("_offset") + local + 1).cast("int")).drop(
        "_part", "_row", "_offset")
