"""Relative support: the share of baskets holding an itemset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def relative_support(itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """Adds ``n_baskets`` = N and ``support`` = support_count / N.

    N counts every basket, empty ones included.
    """
    if n_baskets <= 0:
        raise ValueError("relative support needs at least one basket")
    n = F.lit(int(n_baskets)).cast("long")
    return itemsets.withColumn("n_baskets", n).withColumn(
        "support", F.col("support_count").cast("double") / n)
