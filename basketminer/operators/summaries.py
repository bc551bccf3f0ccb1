"""Compact summaries of a frequent itemset table: maximal and closed itemsets.

Both compare an itemset with its immediate supersets only. That is enough:
counts never grow when items are added, so if some larger frequent superset
exists (or has the same count), one with exactly one more item does too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _covered_subsets(itemsets: DataFrame) -> DataFrame:
    """Each (k-1)-subset of every frequent itemset of 2 or more items, with the superset's count."""
    supersets = itemsets.where(F.size("itemset") >= 2).select(
        "itemset", "support_count", F.posexplode("itemset").alias("pos", "item"))
    return supersets.select(
        F.filter("itemset", lambda e, i: i != F.col("pos")).alias("itemset"),
        F.col("support_count").alias("superset_count"),
    )


def maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Itemsets that no larger frequent itemset of the table contains."""
    covered = _covered_subsets(itemsets).select("itemset").distinct()
    return itemsets.join(covered, "itemset", "left_anti")


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Itemsets whose count is higher than that of every frequent superset in the table."""
    same = _covered_subsets(itemsets)
    ties = itemsets.select("itemset", "support_count").join(
        same, "itemset").where(F.col("superset_count") == F.col("support_count")).select("itemset").distinct()
    return itemsets.join(ties, "itemset", "left_anti")
