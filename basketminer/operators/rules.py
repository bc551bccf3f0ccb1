"""Association rules from a table of frequent itemsets.

A rule splits a frequent itemset S into a nonempty proper subset X (the
antecedent) and the rest Y = S minus X (the consequent, possibly several
items). Its confidence is n(S) / n(X) and its lift n(S) N / (n(X) n(Y)). The
counts of X and Y are looked up by joining the itemset table itself; an
itemset table small enough by measurement is broadcast.

With ``segment_cols`` every lookup stays inside the rule's segment, and N is
the segment's own basket count.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketminer.runtime import Sized, frame, join_side, materialize_sized

# From 2^7 splits an itemset on, rules are grown instead.
LONG_ITEMSET = 6


def select_levels(itemsets: DataFrame, sizes: Iterable[int] | None) -> DataFrame:
    """Keeps the levels that seed rules; ``None`` keeps every level of 2 or more."""
    if sizes is None:
        return itemsets.where(F.col("k") >= 2)
    return itemsets.where(F.col("k").isin([int(s) for s in sizes]))


def rule_splits(itemsets: DataFrame, segment_cols: Sequence[str] = ()) -> DataFrame:
    """Every split of each itemset of 2 or more entries into antecedent and consequent.

    An itemset of k entries gives 2^k - 2 rows. Splits are taken by position,
    so an itemset with a repeated item, such as [a, a, b], gives the same
    antecedent twice, once for each position it can take.
    """
    seg = list(segment_cols)
    seeds = itemsets.where(F.size("itemset") >= 2)
    masks = seeds.select(
        *seg, "itemset", "support_count",
        F.explode(F.expr("sequence(1L, shiftleft(1L, size(itemset)) - 2)")).alias("mask"),
    )
    # Bit i of the mask puts entry i into the antecedent, otherwise the consequent.
    return masks.select(
        *seg, "itemset",
        F.expr("filter(itemset, (e, i) -> shiftright(mask, i) & 1 = 1)").alias("antecedent"),
        F.expr("filter(itemset, (e, i) -> shiftright(mask, i) & 1 = 0)").alias("consequent"),
        "support_count",
    )


def _lookup(rules: DataFrame, itemsets: DataFrame | Sized, key: str, count_name: str,
            must_exist: bool, seg: list[str]) -> DataFrame:
    counts = join_side(itemsets).select(*seg, F.col("itemset").alias(key), F.col("support_count").alias(count_name))
    joined = rules.join(counts, seg + [key], "left")
    if must_exist:
        missing = F.raise_error(F.concat(F.lit(f"itemset table has no count for {key} ["),
                                         F.array_join(F.col(key), ", "), F.lit("]")))
        joined = joined.withColumn(
            count_name, F.when(F.col(count_name).isNull(), missing).otherwise(F.col(count_name)))
    return joined


def rule_confidence(splits: DataFrame, itemsets: DataFrame | Sized, must_exist: bool = True,
                    segment_cols: Sequence[str] = ()) -> DataFrame:
    """Adds ``antecedent_count`` and ``confidence`` = n(S) / n(X).

    A split whose antecedent has no count fails the job when ``must_exist``.
    """
    joined = _lookup(splits, itemsets, "antecedent", "antecedent_count", must_exist, list(segment_cols))
    return joined.select(
        *splits.columns,
        F.col("antecedent_count").cast("long").alias("antecedent_count"),
        (F.col("support_count").cast("double") / F.col("antecedent_count")).alias("confidence"),
    )


def rule_lift(rules: DataFrame, itemsets: DataFrame | Sized, n_baskets: int | DataFrame | Sized,
              must_exist: bool = True, segment_cols: Sequence[str] = ()) -> DataFrame:
    """Adds ``consequent_count`` and ``lift`` = n(S) N / (n(X) n(Y)).

    N is the real number of baskets, empty ones included: one number, or a
    table of ``segment_cols`` plus ``n_baskets`` per segment.
    """
    seg = list(segment_cols)
    joined = _lookup(rules, itemsets, "consequent", "consequent_count", must_exist, seg)
    if isinstance(n_baskets, int):
        n = F.lit(int(n_baskets))
    else:
        joined = joined.join(join_side(n_baskets).select(*seg, F.col("n_baskets").alias("_n")), seg)
        n = F.col("_n")
    lift = (F.col("support_count").cast("double") * n) / (
        F.col("antecedent_count").cast("double") * F.col("consequent_count"))
    return joined.select(*rules.columns, F.col("consequent_count").cast("long").alias("consequent_count"),
                         lift.alias("lift"))


def confidence_fraction(min_confidence: float | str | Fraction) -> Fraction:
    """The threshold as an exact fraction, read from its decimal text."""
    value = min_confidence if isinstance(min_confidence, Fraction) else Fraction(str(min_confidence))
    if value < 0:
        raise ValueError("confidence threshold must not be negative")
    return value


def grown_rules(seeds: DataFrame, itemsets: DataFrame | Sized, min_confidence: float | str | Fraction,
                must_exist: bool = True, segment_cols: Sequence[str] = ()) -> DataFrame:
    """The strong rules of itemsets of distinct items, without listing every split.

    Moving an item from the antecedent to the consequent can only lower the
    confidence. So consequents grow by one item at a time, and only from those of
    strong rules of the same itemset.
    """
    seg = list(segment_cols)
    seeds = materialize_sized(seeds.select(*seg, "itemset", "support_count"))
    ends = seeds.df.select(*seg, "itemset", "support_count", F.explode("itemset").alias("_end")).withColumn(
        "consequent", F.array("_end")).drop("_end")
    found = []
    while True:
        splits = ends.select(*seg, "itemset", F.array_except("itemset", "consequent").alias("antecedent"), "consequent", "support_count")
        strong = materialize_sized(filter_min_confidence(rule_confidence(splits, itemsets, must_exist, seg), min_confidence))
        found.append(strong.df)
        size = len(found)
        left = strong.df.where(F.size("antecedent") > 1).select(
            *seg, "itemset", "support_count", F.slice("consequent", 1, size - 1).alias("_begin"), F.element_at("consequent", -1).alias("_last"))
        right = left.select(*seg, "itemset", "_begin", F.col("_last").alias("_next"))
        ends = left.join(right, [*seg, "itemset", "_begin"]).where("_last < _next").select(
            *seg, "itemset", "support_count", F.concat("_begin", F.array("_last", "_next")).alias("consequent"))
        if strong.empty:
            return reduce(DataFrame.unionByName, found)


def filter_min_confidence(rules: DataFrame, min_confidence: float | str | Fraction = 0.25) -> DataFrame:
    """Keeps rules whose confidence is strictly above the threshold.

    The comparison is exact on the integer counts (for 0.25: 4 n(S) > n(X)),
    so a rule exactly at the threshold is always dropped.
    """
    t = confidence_fraction(min_confidence)
    return rules.where(F.col("support_count") * F.lit(t.denominator)
                       > F.col("antecedent_count") * F.lit(t.numerator))


def association_rules(itemsets: DataFrame | Sized, min_confidence: float | str | Fraction | None = 0.25,
                      sizes: Iterable[int] | None = (3,), n_baskets: int | DataFrame | Sized | None = None,
                      must_exist: bool = True, segment_cols: Sequence[str] = (),
                      single_consequent: bool = False) -> DataFrame:
    """Strong rules from a support table.

    ``sizes`` chooses the levels that seed rules (``None``: every level of 2
    or more); ``min_confidence=None`` keeps every split. With ``n_baskets`` the
    consequent count and lift are added. ``single_consequent`` keeps only
    rules that predict one item. Columns: segment columns, itemset,
    antecedent, consequent, support_count, antecedent_count, confidence, and
    with N also consequent_count and lift.
    """
    seg = list(segment_cols)
    sizes = None if sizes is None else tuple(sizes)
    seeds = select_levels(frame(itemsets), sizes)
    # Long itemsets have too many splits to list; with repeated items, though, a split is more than its items.
    long = (F.size("itemset") > LONG_ITEMSET) & (F.size(F.array_distinct("itemset")) == F.size("itemset"))
    grow = min_confidence is not None and not single_consequent and (
        max(sizes, default=0) > LONG_ITEMSET if sizes is not None else not seeds.where(long).isEmpty())
    splits = rule_splits(seeds.where(~long) if grow else seeds, seg)
    if single_consequent:
        splits = splits.where(F.size("consequent") == 1)
    rules = rule_confidence(splits, itemsets, must_exist, seg)
    if min_confidence is not None:
        rules = filter_min_confidence(rules, min_confidence)
    if grow:
        rules = rules.unionByName(grown_rules(seeds.where(long), itemsets, min_confidence, must_exist, seg))
    if n_baskets is not None:
        rules = rule_lift(rules, itemsets, n_baskets, must_exist, seg)
    return rules
