"""Frequent purchase sequences: what customers buy on later visits.

A customer supports a sequence when its items can be found on visits in strictly
rising time order. The earliest visit at which a prefix can end decides what can
follow it, so only that one is kept per customer and prefix. A customer with very many
visits therefore has no more rows than there are frequent prefixes, and all their ways
to choose visits are never listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketminer.runtime import Sized, materialize, materialize_sized


def overlapping_candidates(level: DataFrame) -> DataFrame:
    """(sequence, item): extensions of the sequences of a level whose last part is in the level, too.

    Every part of a frequent sequence is frequent, so no other extension can be.
    """
    size = F.size("sequence")
    tails = level.select(F.slice("sequence", 1, size - 1).alias("_part"), F.element_at("sequence", -1).alias("item"))
    return level.select("sequence", F.slice("sequence", 2, size - 1).alias("_part")).join(tails, "_part").select("sequence", "item")


def first_after(wanted: DataFrame, visits: DataFrame) -> DataFrame:
    """(customer, sequence, at): the earliest visit with ``item`` after ``at``, for each wanted (customer, sequence, item, at).

    Of a customer's visits with an item only those up to the latest wanted time
    and the first one after it can be an answer. All others are set aside before
    the join, so it stays small for customers who buy the item all the time.
    """
    horizon = wanted.groupBy("customer", "item").agg(F.max("at").alias("horizon"))
    near = visits.join(horizon, ["customer", "item"])
    later = near.where("at > horizon").groupBy("customer", "item").agg(F.min("at").alias("found"))
    near = near.where("at <= horizon").select("customer", "item", F.col("at").alias("found")).unionByName(later)
    return wanted.join(near, ["customer", "item"]).where("found > at").groupBy("customer", "sequence", "item").agg(
        F.min("found").alias("at")).select("customer", F.array_append("sequence", F.col("item")).alias("sequence"), "at")


def extensions(ends: DataFrame, wanted: DataFrame) -> DataFrame:
    """The wanted (sequence, item) pairs that a customer may complete: ``item`` was bought after the sequence's end.

    ``ends`` has customer, sequence, at and the customer's ``spans``: a map from
    items to their first and last time. So no extension has to be shuffled to be checked.
    """
    return ends.join(wanted, "sequence").withColumn("span", F.col("spans")[F.col("item")]).where("span.last > at")


def mine_sequences(visits: DataFrame, count_above: int, max_size: int = 4) -> dict[int, Sized]:
    """Frequent sequences by size, each as a table of ``sequence`` and ``support_count``.

    ``visits`` has customer, item and at; repeated rows count once and rows with a
    null are ignored. A sequence is frequent when more than ``count_above``
    customers support it; items may repeat in it.

    Each customer's first and last time with every frequent item are kept in one
    map. A level is counted beside that map, so only ends of frequent sequences
    are shuffled, never their possible extensions.
    """
    visits = materialize(visits.select("customer", "item", "at").dropna())
    spans = materialize(visits.groupBy("customer", "item").agg(F.min("at").alias("first"), F.max("at").alias("last")))
    counted = spans.groupBy(F.array("item").alias("sequence")).agg(F.count(F.lit(1)).alias("support_count"))
    levels = {1: materialize_sized(counted.where(F.col("support_count") > count_above))}
    frequent = levels[1].for_join().select(F.element_at("sequence", 1).alias("item"))
    spans = spans.join(frequent, "item", "left_semi")
    entry = F.struct("item", F.struct("first", "last").alias("span"))
    bought = materialize(spans.groupBy("customer").agg(F.map_from_entries(F.collect_list(entry)).alias("spans")))
    rebuys = materialize(visits.join(spans.where("last > first"), ["customer", "item"]).where("at > first").select("customer", "item", "at"))
    ends = bought.select("customer", "spans", F.explode("spans").alias("item", "span")).select(
        "customer", "spans", F.array("item").alias("sequence"), F.col("span.first").alias("at"))
    for k in range(2, max_size + 1):
        if levels[k - 1].empty:
            break
        if k == 2:
            grown = ends.select("sequence", "at", F.explode("spans").alias("item", "span")).where("span.last > at")
        else:
            candidates = materialize_sized(overlapping_candidates(levels[k - 1].df))
            grown = extensions(ends, candidates.for_join())
        longer = grown.groupBy(F.array_append("sequence", F.col("item")).alias("sequence"))
        levels[k] = materialize_sized(longer.agg(F.count(F.lit(1)).alias("support_count")).where(F.col("support_count") > count_above))
        if k < max_size:
            found = levels[k].for_join().select(F.slice("sequence", 1, k - 1).alias("sequence"), F.element_at("sequence", -1).alias("item"))
            wanted = materialize(extensions(ends, found).select("customer", "sequence", "item", "at", "span.first"))
            # The item's first visit ends the sequence, unless it came too early.
            at_first = wanted.where("first > at").select(
                "customer", F.array_append("sequence", F.col("item")).alias("sequence"), F.col("first").alias("at"))
            at_rebuy = materialize(first_after(wanted.where("first <= at").drop("first"), rebuys))
            ends = at_first.unionByName(at_rebuy).join(bought, "customer")
    return levels


def sequence_rules(levels: dict[int, Sized]) -> DataFrame:
    """Each sequence of 2 or more items as a rule from its first items to its last one.

    Columns: antecedent (in purchase order), consequent, support_count, antecedent_count, confidence.
    """
    rules = None
    for k in sorted(levels)[1:]:
        before = levels[k - 1].for_join().select(F.col("sequence").alias("antecedent"), F.col("support_count").alias("antecedent_count"))
        split = levels[k].df.select(F.slice("sequence", 1, k - 1).alias("antecedent"), F.element_at("sequence", -1).alias("consequent"),
                                    "support_count")
        found = split.join(before, "antecedent").select(
            "antecedent", "consequent", "support_count", "antecedent_count",
            (F.col("support_count") / F.col("antecedent_count")).alias("confidence"))
        rules = found if rules is None else rules.unionByName(found)
    return rules
