"""Levels too large to broadcast, and rules of long itemsets, give what the plain way gives."""

import random
from itertools import combinations

import pytest

from basketminer.operators.mining import joined_candidates, mine_levels, union_levels
from basketminer.operators.rules import association_rules, filter_min_confidence, grown_rules, rule_confidence, rule_splits
from basketminer.runtime import BROADCAST_BUDGET_CONF


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture()
def budget(spark):
    yield lambda size: spark.conf.set(BROADCAST_BUDGET_CONF, size)
    spark.conf.unset(BROADCAST_BUDGET_CONF)


@pytest.mark.parametrize("repeats", [False, True])
@pytest.mark.parametrize("size", ["0", "150", "2000"])
def test_levels_beyond_the_budget(spark, budget, size, repeats):
    draw = random.Random(7)
    baskets = [[draw.choice("aabbcdefgh") for _ in range(draw.randrange(9))] for _ in range(60)]
    baskets = spark.createDataFrame([(sorted(b if repeats else set(b)),) for b in baskets], "items array<string>")
    expected = rows(union_levels(mine_levels(baskets, 4)).df)
    budget(size)
    assert rows(union_levels(mine_levels(baskets, 4)).df) == expected and len(expected) > 40


def test_candidates_have_all_their_subsets_in_the_level(spark):
    level = ["ab", "ac", "bc", "bd", "cd", "aa"]
    found = joined_candidates(spark.createDataFrame([(list(s),) for s in level], "itemset array<string>"), 3)
    assert sorted("".join(r["itemset"]) for r in found.collect()) == ["aaa", "aab", "aac", "abc", "bcd"]


def subset_counts(spark, items, baskets):
    counts = [(list(s), k, sum(set(s) <= b for b in baskets)) for k in range(1, len(items) + 1) for s in combinations(items, k)]
    return spark.createDataFrame(counts, "itemset array<string>, k int, support_count long")


def test_grown_rules_equal_all_strong_splits(spark):
    draw = random.Random(3)
    baskets = [set("abcdefgh")] * 3 + [{i for i in "abcdefgh" if draw.random() < 0.7} for _ in range(40)]
    itemsets = subset_counts(spark, "abcdefgh", baskets)
    plain = lambda seeds: filter_min_confidence(rule_confidence(rule_splits(seeds), itemsets), "0.4")
    assert rows(grown_rules(itemsets.where("k = 5"), itemsets, "0.4")) == rows(plain(itemsets.where("k = 5")))
    assert rows(association_rules(itemsets, "0.4", sizes=None)) == rows(plain(itemsets))


def test_a_long_itemset_looks_up_only_what_strong_rules_need(spark):
    # Invented counts: leaving out a or b gives a strong rule; no other count of fewer than 19 items but theirs is there.
    items = [f"i{k:02d}" for k in range(20)]
    counts = [(items, 20, 50)] + [(items[:k] + items[k + 1:], 19, 60 if k < 2 else 900) for k in range(20)] + [(items[2:], 18, 90)]
    itemsets = spark.createDataFrame(counts, "itemset array<string>, k int, support_count long")
    found = association_rules(itemsets, "0.5", sizes=(20,)).collect()
    assert sorted("".join(r.consequent) for r in found) == ["i00", "i00i01", "i01"]
