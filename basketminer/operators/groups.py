"""Groups of items that are bought for one purpose, found from pairs that go together.

Two items are linked when they meet often, and more often than chance has it. Three
items linked pairwise are a triangle, and triangles that share a link belong together.
An item can be in several groups, as one common item doesn't connect them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketminer.operators.mining import mine_levels
from basketminer.runtime import materialize, materialize_sized


def linked_items(baskets: DataFrame, n_baskets: int, count_above: int, lift_above: int) -> DataFrame:
    """(a, b), a < b: items that more than ``count_above`` baskets hold together, with a lift above the limit."""
    levels = mine_levels(baskets, count_above, 2)
    if 2 not in levels:
        return baskets.sparkSession.createDataFrame([], "a string, b string")
    count = lambda name: levels[1].for_join().select(F.element_at("itemset", 1).alias(name), F.col("support_count").alias(f"n_{name}"))
    pairs = levels[2].df.select(F.element_at("itemset", 1).alias("a"), F.element_at("itemset", 2).alias("b"), "support_count")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    often = exact("support_count") * F.lit(n_baskets) > exact("n_a") * exact("n_b") * F.lit(lift_above)
    return pairs.join(count("a"), "a").join(count("b"), "b").where(often).select("a", "b")


def triangle_groups(links: DataFrame) -> DataFrame:
    """(link, label): the links (a, b) of all triangles; those connected by triangles with a common link share a label.

    Each triangle takes the smallest label of its links and each link that of its
    triangles; a label's own label is followed at once, so chains shorten quickly.
    """
    links = materialize(links)
    second = links.select(F.col("a").alias("b"), F.col("b").alias("c"))
    open_ends = links.join(second, "b")
    triangles = open_ends.join(links.select("a", F.col("b").alias("c")), ["a", "c"], "left_semi")
    sides = F.array(*(F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in (("a", "b"), ("a", "c"), ("b", "c"))))
    members = materialize(triangles.select(F.struct("a", "b", "c").alias("triangle"), F.explode(sides).alias("link")))
    labels = materialize(members.select("link").distinct().withColumn("label", F.col("link")))
    while True:
        least = members.join(labels, "link").groupBy("triangle").agg(F.min("label").alias("label"))
        new = members.join(least, "triangle").groupBy("link").agg(F.min("label").alias("label"))
        new = materialize(new)
        further = new.select(F.col("link").alias("label"), F.col("label").alias("_label"))
        new = materialize(new.join(further, "label").select("link", F.col("_label").alias("label")))
        changed = new.join(labels.withColumnRenamed("label", "_before"), "link").where("label <> _before")
        labels = new
        if changed.isEmpty():
            return labels


def item_groups(baskets: DataFrame, divisor: int = 1000, least: int = 5, lift_above: int = 2) -> DataFrame:
    """Groups of items with the number of baskets that hold at least three of them: items, n_items, support_count.

    ``baskets`` has ``items``, distinct and sorted. Linked items are held together
    by more than max(``least``, N / ``divisor``) baskets. Groups of the same items
    are one.
    """
    # Written, so that a basket keeps its number when a lost task is run again.
    baskets = materialize(baskets.select("items").withColumn("basket", F.monotonically_increasing_id()))
    n = baskets.count()
    links = linked_items(baskets, n, max(least, n // divisor), lift_above)
    groups = triangle_groups(links).groupBy("label").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.array("link.a", "link.b"))))).alias("items"))
    groups = materialize_sized(groups.select("items").distinct().withColumn("group", F.monotonically_increasing_id()))
    of_item = materialize_sized(groups.df.select("group", F.explode("items").alias("item")))
    held = baskets.select("basket", F.explode("items").alias("item")).join(of_item.for_join(), "item")
    counts = materialize(held.groupBy("basket", "group").count().where(F.col("count") >= 3).groupBy("group").agg(
        F.count(F.lit(1)).alias("support_count")))
    return groups.df.join(counts, "group", "left").select(
        "items", F.size("items").alias("n_items"), F.coalesce("support_count", F.lit(0)).alias("support_count"))
