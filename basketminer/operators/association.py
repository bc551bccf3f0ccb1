"""Item pairs that meet more or less often than chance explains, never meeting included.

Pairs that never meet are in no basket, so counting doesn't find them. They come from
the item counts: a pair is worth a test when the product of both counts is large
enough. Items are banded by the binary logarithm of their count, and each item meets
only the bands that can reach that product, so no cross join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketminer.operators.counting import item_counts, itemset_counts
from basketminer.operators.mining import candidate_occurrences
from basketminer.runtime import Sized, keep, materialize_sized

# A 0.1 % chance of error at one degree of freedom.
CHI_SQUARE_ABOVE = 10.828
# Items of one band that one task compares with others.
PART_ITEMS = 10_000


def pairs_by_count(items: Sized, product: float) -> DataFrame:
    """All (a, b, n_a, n_b) of two different items with a < b whose counts multiply to at least ``product``.

    ``items`` has item and n. Each item is sent to the bands that it can reach the
    product with, and to every part of a band too large for one task.
    """
    parts = items.rows // PART_ITEMS + 1
    band = F.floor(F.log2("n"))
    # Counts of a band are below 2 to the power of band + 1.
    lowest = F.greatest(F.ceil(F.log2(F.lit(float(max(product, 1))) / F.col("n"))) - 1, F.lit(0))
    highest = items.df.agg(F.max(band)).first()[0] or 0
    left = items.df.where(lowest <= highest).select(
        F.col("item").alias("a"), F.col("n").alias("n_a"), F.explode(F.sequence(lowest, F.lit(highest))).alias("band")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = items.df.select(F.col("item").alias("b"), F.col("n").alias("n_b"), band.alias("band"),
                            F.pmod(F.xxhash64("item"), F.lit(parts)).cast("int").alias("part"))
    enough = F.col("n_a").cast("double") * F.col("n_b") >= product
    return left.join(right, ["band", "part"]).where((F.col("a") < F.col("b")) & enough).select("a", "b", "n_a", "n_b")


def associated_pairs(baskets: DataFrame, least_expected: float = 5, above: float = CHI_SQUARE_ABOVE) -> DataFrame:
    """Pairs whose chi-square value for being in the same basket is above the limit.

    ``baskets`` has ``items``, distinct and sorted; empty baskets count. Pairs
    expected in fewer than ``least_expected`` baskets, and items in all baskets,
    aren't tested. Columns: itemset, support_count, expected, chi_square, and
    relation: ``together`` or ``apart``.
    """
    baskets = keep(baskets.select("items"))
    n = baskets.count()
    counted = item_counts(baskets).select("itemset", F.element_at("itemset", 1).alias("item"), F.col("support_count").alias("n"))
    items = materialize_sized(counted.where(F.col("n") < n))
    most = items.df.agg(F.max("n")).first()[0] or 0
    items = materialize_sized(items.df.where(F.col("n").cast("double") * most >= least_expected * n))
    tested = pairs_by_count(items, least_expected * n).select(F.array("a", "b").alias("itemset"), "n_a", "n_b")
    met = materialize_sized(itemset_counts(candidate_occurrences(baskets, {1: items}, 2)).select("itemset", "support_count"))
    baskets.unpersist()
    rows = tested.join(met.df, "itemset", "left").withColumn("support_count", F.coalesce("support_count", F.lit(0)))
    a, b, total = F.col("n_a").cast("double"), F.col("n_b").cast("double"), F.lit(float(n))
    beyond = total * F.col("support_count") - a * b
    chi_square = total * beyond * beyond / (a * b * (total - a) * (total - b))
    return rows.select("itemset", "support_count", (a * b / total).alias("expected"), chi_square.alias("chi_square")).where(
        F.col("chi_square") > above).withColumn(
        "relation", F.when(F.col("support_count") > F.col("expected"), "together").otherwise("apart"))
