"""Choosing itemsets and rules by more than one common threshold."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketminer.operators.mining import mine_levels, union_levels
from basketminer.operators.rules import association_rules, confidence_fraction
from basketminer.runtime import Sized, materialize, materialize_sized


def _smaller_sets(itemsets: DataFrame) -> DataFrame:
    """(itemset, support_count, part): every itemset of 2 or more items with each of its subsets of one item less."""
    long = itemsets.where(F.size("itemset") > 1).select("itemset", "support_count", F.explode("itemset").alias("_item"))
    return long.select("itemset", "support_count", F.array_remove("itemset", F.col("_item")).alias("part"))


def representative_rules(itemsets: Sized, min_confidence: float | str | Fraction = 0.25) -> DataFrame:
    """Strong rules that no other strong rule covers: none has part of the antecedent and all the items.

    ``itemsets`` holds all frequent itemsets of distinct items, of every size. If a
    rule is covered at all, then by one that has one item more or whose antecedent
    has one item less. So the most frequent set with one more item, and the least
    frequent antecedent with one less, decide.
    """
    limit = confidence_fraction(min_confidence)
    least, most = limit.numerator, limit.denominator
    parts = materialize(_smaller_sets(itemsets.df))
    larger = parts.groupBy(F.col("part").alias("itemset")).agg(F.max("support_count").alias("_larger"))
    counts = itemsets.for_join().select(F.col("itemset").alias("part"), F.col("support_count").alias("_n"))
    smaller = parts.join(counts, "part").groupBy(F.col("itemset").alias("antecedent")).agg(F.min("_n").alias("_smaller"))
    rules = association_rules(itemsets, min_confidence, sizes=None).join(larger, "itemset", "left").join(smaller, "antecedent", "left")
    more_items = F.coalesce(F.col("_larger") * most > F.col("antecedent_count") * least, F.lit(False))
    less_given = F.coalesce(F.col("support_count") * most > F.col("_smaller") * least, F.lit(False))
    return rules.where(~more_items & ~less_given).select("antecedent", "consequent", "support_count", "confidence")


def itemsets_of_rare_items(lines: DataFrame, least: int = 5, max_size: int = 4) -> DataFrame:
    """Itemsets that more than half of the baskets with their rarest item hold, and more than ``least`` baskets.

    ``lines`` has basket and item. No common threshold finds these, but among
    the baskets of one item the share can only fall as items are added. So each
    item gets its own baskets, without the rarer items, and its own threshold, and
    all are mined in the same passes. Columns: itemset, k, support_count,
    rarest_count, share.
    """
    lines = materialize(lines.select("basket", "item").distinct())
    counts = materialize_sized(lines.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > least))
    ranked = lines.join(counts.for_join(), "item").groupBy("basket").agg(F.array_sort(F.collect_list(F.struct("n", "item"))).alias("ranked"))
    # By count, then name: what follows an item is at least as common.
    places = ranked.select("ranked", F.posexplode("ranked").alias("place", "entry"))
    others = F.slice("ranked", F.col("place") + 2, F.size("ranked") - F.col("place") - 1)["item"]
    own = places.select(F.col("entry.item").alias("rarest"), F.array_sort(others).alias("items")).where(F.size("items") > 0)
    limits = materialize_sized(counts.df.select(
        F.col("item").alias("rarest"), F.col("n").alias("rarest_count"),
        F.greatest(F.lit(least), F.floor(F.col("n") / 2)).cast("long").alias("count_above")))
    found = union_levels(mine_levels(own, limits, max_size - 1, segment_cols=["rarest"]), ["rarest"]).df
    found = found.join(limits.for_join().select("rarest", "rarest_count"), "rarest")
    return found.select(F.array_sort(F.array_append("itemset", F.col("rarest"))).alias("itemset"), (F.col("k") + 1).alias("k"),
                        "support_count", "rarest_count", (F.col("support_count") / F.col("rarest_count")).alias("share"))
