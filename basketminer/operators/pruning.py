"""Subset pruning: a k-itemset can only be frequent when all its (k-1)-subsets are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketminer.runtime import Sized, join_side


def drop_position(itemset: str, j: int, k: int) -> Column:
    """The (k-1)-subset of a k-itemset without its j-th entry (1-based)."""
    col = F.col(itemset)
    return F.concat(F.slice(col, 1, j - 1), F.slice(col, j + 1, k - j))


def semi_join_on(df: DataFrame, key: Column, level: DataFrame | Sized, segment_cols: Sequence[str] = (),
                 key_name: str = "_probe") -> DataFrame:
    """Keeps rows whose ``key`` array (within their segment) is an itemset of ``level``."""
    seg = list(segment_cols)
    right = join_side(level).select(*seg, F.col("itemset").alias(key_name))
    return df.withColumn(key_name, key).join(right, seg + [key_name], "left_semi").drop(key_name)


def prune_candidates(occurrences: DataFrame, previous: DataFrame | Sized, k: int,
                     skip_last: bool = False, segment_cols: Sequence[str] = ()) -> DataFrame:
    """Keeps a k-itemset only if every (k-1)-subset is in ``previous``.

    ``occurrences`` has an ``itemset`` column of k entries; subsets are taken by
    position, so repeated items are handled as the counting job counts them.
    ``skip_last`` leaves out the subset that drops the last entry, for callers
    that already checked that prefix. Each check is a semi-join; a measured
    small level is broadcast, so the checks run in one stage without a shuffle.
    """
    last = k - 1 if skip_last else k
    for j in range(1, last + 1):
        occurrences = semi_join_on(occurrences, drop_position("itemset", j, k), previous, segment_cols)
    return occurrences
