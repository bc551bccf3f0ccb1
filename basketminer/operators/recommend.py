"""Matching rules to baskets and ranking recommendations.

A rule applies to a basket when its antecedent is contained in the basket.
The antecedents contained in a basket are its combinations of up to the
longest antecedent size, generated with the same prefix pruning as mining (an
antecedent is always a frequent itemset), and joined to the rules on the
antecedent. The per-basket ranking is a window with a row-number limit, which
Spark evaluates with a partial top-k before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketminer.operators.mining import prefix_combinations
from basketminer.runtime import Sized, join_side


def contained_itemsets(baskets: DataFrame, levels: Mapping[int, DataFrame | Sized], max_size: int,
                       key_cols: Sequence[str], items_col: str = "items") -> DataFrame:
    """(key, itemset) for each frequent itemset of up to ``max_size`` items inside each basket."""
    parts = []
    for size in range(1, max_size + 1):
        if size not in levels:
            break
        combos = prefix_combinations(baskets, levels, size, items_col, keep_cols=list(key_cols))
        level = levels[size]
        right = join_side(level).select(F.col("itemset"))
        parts.append(combos.join(right, "itemset", "left_semi"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def matching_rules(baskets: DataFrame, rules: DataFrame | Sized, levels: Mapping[int, DataFrame | Sized],
                   key_cols: Sequence[str], max_antecedent: int, items_col: str = "items") -> DataFrame:
    """Rules whose antecedent lies in the basket: key, antecedent and the rule columns."""
    contained = contained_itemsets(baskets, levels, max_antecedent, key_cols, items_col)
    rule_side = join_side(rules)
    return contained.withColumnRenamed("itemset", "antecedent").join(rule_side, "antecedent")


def top_per_key(df: DataFrame, key_cols: Sequence[str], order: Sequence, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each key in the given order, numbered from 1."""
    w = Window.partitionBy(*key_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def recommend(baskets: DataFrame, rules: DataFrame | Sized, levels: Mapping[int, DataFrame | Sized],
              key_cols: Sequence[str], n: int = 3, max_antecedent: int = 3, items_col: str = "items") -> DataFrame:
    """Up to ``n`` items per basket, from one-item-consequent rules whose antecedent it holds.

    Items already in the basket are not suggested; an item's score is the
    highest confidence among the rules suggesting it. Ties go to the item that
    sorts first. Columns: key columns, rank, item, score. Keys must not be null.
    """
    matched = matching_rules(baskets, rules, levels, key_cols, max_antecedent, items_col)
    scored = matched.groupBy(*key_cols, F.element_at("consequent", 1).alias("item")).agg(
        F.max("confidence").alias("score"))
    # Matched rules carry only the key; what a basket holds is taken out once per suggested item.
    held = baskets.select(*key_cols, F.explode(items_col).alias("item"))
    new = scored.join(held, [*key_cols, "item"], "left_anti")
    ranked = top_per_key(new, key_cols, [F.col("score").desc(), F.col("item").asc()], n)
    return ranked.select(*key_cols, F.col("rank").cast("int").alias("rank"), "item", "score")
