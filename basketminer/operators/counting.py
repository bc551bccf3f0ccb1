"""Counting items and itemsets, and the support threshold.

Counts are plain ``groupBy().count()`` aggregates: Spark combines them within
each task before the shuffle, so a hot itemset sends one partial count per task
rather than one row per occurrence. The threshold is applied to the final count
only, never to a partial one.

``segment_cols`` names columns (a store, a month) that split the baskets into
independent populations; every count and threshold is then per segment, and
all segments are mined by the same distributed job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketminer.runtime import Sized, join_side

def item_counts(baskets: DataFrame, items_col: str = "items", segment_cols: Sequence[str] = ()) -> DataFrame:
    """Level 1: occurrences of each item, as one-item itemsets.

    With baskets of distinct items this is the number of baskets holding it.
    """
    seg = list(segment_cols)
    return (
        baskets.select(*seg, F.explode(items_col).alias("item"))
        .groupBy(*seg, "item")
        .agg(F.count(F.lit(1)).alias("support_count"))
        .select(*seg, F.array("item").alias("itemset"), F.lit(1).alias("k"), "support_count")
    )


def itemset_counts(occurrences: DataFrame, segment_cols: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each itemset, with its size as ``k``."""
    seg = list(segment_cols)
    return (
        occurrences.groupBy(*seg, "itemset")
        .agg(F.count(F.lit(1)).alias("support_count"))
        .select(*seg, "itemset", F.size("itemset").cast("int").alias("k"), "support_count")
    )


def filter_min_support(itemsets: DataFrame, count_above: int | DataFrame | Sized,
                       segment_cols: Sequence[str] = ()) -> DataFrame:
    """Keeps itemsets whose count is strictly above the threshold.

    ``count_above`` is one number, or a table of ``segment_cols`` plus a
    ``count_above`` column holding each segment's own threshold.
    """
    if isinstance(count_above, int):
        return itemsets.where(F.col("support_count") > F.lit(int(count_above)))
    thresholds = join_side(count_above).select(*segment_cols, F.col("count_above").alias("_above"))
    return (itemsets.join(thresholds, list(segment_cols))
            .where(F.col("support_count") > F.col("_above")).drop("_above"))
