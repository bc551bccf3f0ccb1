"""Building and cleaning baskets.

A basket table has an ``items array<string>`` column plus whatever key columns
the caller keeps. Items are sorted ascending by UTF-8 bytes (Spark's binary
string order), so the same set of items always has the same array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def baskets_from_rows(df: DataFrame, basket_cols: Sequence[str], item_col: str,
                      distinct: bool = True, items_col: str = "items") -> DataFrame:
    """Groups ``(basket, item)`` rows into one basket per key.

    Null items are dropped; a key whose rows all have null items gets an empty
    basket. With ``distinct`` each item appears once, otherwise once per row.
    The group key is the basket key, so one group is one basket: a skewed item
    does not make a large group.
    """
    gather = F.collect_set if distinct else F.collect_list
    return df.groupBy(*basket_cols).agg(F.array_sort(gather(F.col(item_col))).alias(items_col))


def canonicalize_baskets(baskets: DataFrame, distinct: bool = True, items_col: str = "items") -> DataFrame:
    """Removes every U+0020 from the items and sorts them.

    Null entries are dropped first; with ``distinct`` repeats are then removed,
    after the spaces, so ``ice tea`` and ``icetea`` become one item.
    """
    items = F.transform(F.array_compact(F.col(items_col)), lambda item: F.replace(item, F.lit(" "), F.lit("")))
    if distinct:
        items = F.array_distinct(items)
    return baskets.withColumn(items_col, F.array_sort(items))
