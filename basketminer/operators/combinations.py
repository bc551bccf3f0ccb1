"""Expanding baskets into their k-item combinations.

Combinations are taken by position in the sorted basket, one item per step: a
step explodes the remaining tail of the basket, appends the item to the prefix
and keeps only the items after it as the new tail. Rows stream through the
generators, so no basket's combinations are held in memory at once, and a
prefix can be pruned after any step before it is extended further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def start_prefixes(baskets: DataFrame, k: int, keep: Sequence[str] = (), items_col: str = "items") -> DataFrame:
    """Rows of (kept columns, empty prefix, whole basket as tail) for baskets of at least k items."""
    return baskets.where(F.size(items_col) >= k).select(
        *keep,
        # An empty array of the basket's own element type.
        F.slice(items_col, 1, 0).alias("prefix"),
        F.col(items_col).alias("rest"),
    )


def extend_prefixes(rows: DataFrame, remaining: int, keep: Sequence[str] = ()) -> DataFrame:
    """Appends one more item to every prefix.

    ``remaining`` is the number of items still to add after this step; rows
    whose tail is too short to finish a combination are dropped at once.
    """
    exploded = rows.select(*keep, "prefix", "rest", F.posexplode("rest").alias("pos", "item"))
    out = exploded.select(
        *keep,
        F.array_append("prefix", F.col("item")).alias("prefix"),
        F.slice("rest", F.col("pos") + 2, F.size("rest") - F.col("pos") - 1).alias("rest"),
    )
    if remaining > 0:
        out = out.where(F.size("rest") >= remaining)
    return out


def basket_combinations(baskets: DataFrame, k: int, keep: Sequence[str] = (),
                        items_col: str = "items") -> DataFrame:
    """Every k-combination of each basket's positions, as ``itemset`` rows.

    A basket of width w yields C(w, k) rows, none when w < k. Repeated items
    stay apart by position, so ``[a, a, b]`` gives ``[a, a]`` once and
    ``[a, b]`` twice for k = 2.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows = start_prefixes(baskets, k, keep, items_col)
    for step in range(1, k + 1):
        rows = extend_prefixes(rows, k - step, keep)
    return rows.select(*keep, F.col("prefix").alias("itemset"))
