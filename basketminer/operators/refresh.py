"""Keeping frequent itemsets current without mining all baskets again.

Besides the frequent itemsets, those just below the threshold are counted as well:
every itemset in more than ``tracked_above`` baskets. A new batch then adds to known
counts. An itemset that isn't tracked can only have passed that limit if the batch alone
holds it more often than the limit has risen, so the batch is mined with that threshold,
and older baskets are read for the few itemsets found that way.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketminer.operators.counting import itemset_counts
from basketminer.operators.mining import mine_levels, union_levels, wanted_occurrences
from basketminer.runtime import Sized, materialize_sized

# Itemsets are tracked from this share of the threshold on.
TRACKED_FROM = 0.8


def tracked_above(count_above: int) -> int:
    return int(count_above * TRACKED_FROM)


def count_itemsets(baskets: DataFrame, wanted: Sized, max_size: int) -> DataFrame:
    """(itemset, support_count) of the ``wanted`` itemsets (itemset, k) that some basket holds.

    Baskets are expanded only along the wanted itemsets' own beginnings.
    """
    counts = []
    for k in range(1, max_size + 1):
        level = Sized(wanted.df.where(F.col("k") == k), wanted.rows, wanted.bytes)
        counts.append(itemset_counts(wanted_occurrences(baskets, level, k)).select("itemset", "support_count"))
    return reduce(DataFrame.unionByName, counts)


def first_tracked(baskets: DataFrame, count_above: int, max_size: int = 4) -> DataFrame:
    """The tracked itemsets of a first load: itemset, k, support_count, frequent, frequent_since (null)."""
    found = union_levels(mine_levels(baskets, tracked_above(count_above), max_size)).df
    return found.select("itemset", "k", "support_count", (F.col("support_count") > count_above).alias("frequent"),
                        F.lit(None).cast("date").alias("frequent_since"))


def add_batch(tracked: DataFrame, batch: DataFrame, earlier: Callable[[], DataFrame], count_before: int, count_above: int,
              day, max_size: int = 4) -> DataFrame:
    """The tracked itemsets after one more batch of baskets.

    ``count_before`` and ``count_above`` are the thresholds before and after it.
    ``earlier`` gives all older baskets; it is only called when itemsets turn up
    whose older count isn't known. Itemsets that become frequent get ``day`` as
    ``frequent_since``.
    """
    limit = tracked_above(count_above)
    mined = union_levels(mine_levels(batch, limit - tracked_above(count_before), max_size)).df
    tracked = materialize_sized(tracked)
    new = materialize_sized(mined.join(tracked.for_join(), "itemset", "left_anti").select("itemset", "k", "support_count"))
    added = count_itemsets(batch, tracked, max_size).withColumnRenamed("support_count", "_added")
    known = tracked.df.join(added, "itemset", "left").withColumn("support_count", F.col("support_count") + F.coalesce("_added", F.lit(0)))
    known = known.select("itemset", "k", "support_count", "frequent", "frequent_since")
    if not new.empty:
        before = count_itemsets(earlier(), new, max_size).withColumnRenamed("support_count", "_before")
        total = F.col("support_count") + F.coalesce("_before", F.lit(0))
        known = known.unionByName(new.df.join(before, "itemset", "left").select(
            "itemset", "k", total.alias("support_count"), F.lit(False).alias("frequent"), F.lit(None).cast("date").alias("frequent_since")))
    now = F.col("support_count") > count_above
    since = F.when(now & F.col("frequent"), F.col("frequent_since")).when(now, F.lit(day))
    return known.where(F.col("support_count") > limit).select(
        "itemset", "k", "support_count", now.alias("frequent"), since.alias("frequent_since"))
