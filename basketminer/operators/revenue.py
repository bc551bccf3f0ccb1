"""Itemsets by the money they earn rather than by the baskets that hold them.

The revenue of an itemset can be high though that of each subset is low, so it can't
prune by itself. What the baskets holding a set are worth as a whole can: it is at
least the revenue of the set and of every larger one, and it only falls as items are
added. Sets are mined level by level on that bound, and the revenue itself decides
what is reported.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketminer.operators.combinations import extend_prefixes, start_prefixes
from basketminer.operators.pruning import prune_candidates, semi_join_on
from basketminer.runtime import Sized, keep, materialize, materialize_sized

# Room for rounding when sums of doubles are compared with the limit.
ROUNDING = 1e-9


def promising_values(values: DataFrame, limit: float) -> DataFrame:
    """The (basket, item, value) rows of items that can be in a set worth more than ``limit``.

    An item counts with the whole value of its baskets. Once the others are gone
    the baskets are worth less, which can rule out more items.
    """
    items = None
    while True:
        worth = values.groupBy("basket").agg(F.sum("value").alias("worth"))
        bounds = values.join(worth, "basket").groupBy("item").agg(F.sum("worth").alias("bound"))
        found = materialize_sized(bounds.where(F.col("bound") > limit).select("item"))
        if found.rows == items:
            return values
        items = found.rows
        values = materialize(values.join(found.for_join(), "item", "left_semi"))


def high_value_itemsets(lines: DataFrame, share: float, max_size: int = 4) -> DataFrame:
    """Itemsets of up to ``max_size`` items that earn more than ``share`` of all value.

    ``lines`` has basket, item and value (above 0); an item's lines in a basket are
    added up. Columns: itemset (sorted), k, support_count (baskets that hold it),
    revenue (of its own items in them) and share.
    """
    values = materialize(lines.groupBy("basket", "item").agg(F.sum("value").alias("value")))
    total = values.agg(F.sum("value")).first()[0] or 0.0
    limit = total * share
    values = promising_values(values, limit * (1 - ROUNDING))
    entries = F.array_sort(F.collect_list(F.struct("item", "value")))
    baskets = keep(values.groupBy("basket").agg(entries.alias("entries"), F.sum("value").alias("worth")).select("entries", "worth"))
    levels: dict[int, Sized] = {}
    try:
        for k in range(1, max_size + 1):
            rows = start_prefixes(baskets, k, ["worth"], "entries")
            for j in range(1, k + 1):
                rows = extend_prefixes(rows, k - j, ["worth"])
                if j < k:
                    rows = semi_join_on(rows, F.col("prefix.item"), levels[j])
            earned = reduce(lambda a, b: a + b, (F.element_at("prefix.value", j) for j in range(1, k + 1)))
            held = rows.select(F.col("prefix.item").alias("itemset"), earned.alias("revenue"), "worth")
            if k > 1:
                held = prune_candidates(held, levels[k - 1], k, skip_last=True)
            sums = held.groupBy("itemset").agg(F.count(F.lit(1)).alias("support_count"), F.sum("revenue").alias("revenue"),
                                               F.sum("worth").alias("bound"))
            levels[k] = materialize_sized(sums.where(F.col("bound") > limit * (1 - ROUNDING)))
            if levels[k].empty:
                break
    finally:
        baskets.unpersist()
    found = reduce(DataFrame.unionByName, (level.df.withColumn("k", F.lit(k)) for k, level in levels.items()))
    return found.where(F.col("revenue") > limit).select(
        "itemset", "k", "support_count", "revenue", (F.col("revenue") / F.lit(total)).alias("share"))
