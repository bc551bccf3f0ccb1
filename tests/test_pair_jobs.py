"""Pairs beyond chance and sets by revenue, against reference SQL and invented baskets."""

import os
from itertools import combinations

import pytest

from basketminer.operators.association import associated_pairs, pairs_by_count
from basketminer.operators.revenue import high_value_itemsets
from basketminer.plans import pairs
from basketminer.runtime import materialize_sized
from tests.conftest import data_root
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_their_sql(spark, folder):
    tables = os.path.join(data_root(), folder)
    assert_matches_sql(pairs.pairs_beyond_chance(spark, tables), tables, pairs.PAIRS_BEYOND_CHANCE_SQL, "pairs")
    assert_matches_sql(pairs.high_revenue_itemsets(spark, tables), tables, pairs.HIGH_REVENUE_ITEMSETS_SQL, "revenue")


def test_pairs_that_never_meet_are_found(spark):
    # Invented baskets: rye and tea are never bought together, milk and oats always; salt is in all but one basket.
    rows = [(["rye", "salt"],)] * 30 + [(["salt", "tea"],)] * 30 + [(["milk", "oats", "salt"],)] * 25 + [([],)]
    found = {tuple(r["itemset"]): (r.support_count, r.relation) for r in
             associated_pairs(spark.createDataFrame(rows, "items array<string>")).collect()}
    assert found[("rye", "tea")] == (0, "apart")
    assert found[("milk", "oats")] == (25, "together")
    assert all(pair in {("milk", "rye"), ("milk", "tea"), ("oats", "rye"), ("oats", "tea")} for pair in
               set(found) - {("rye", "tea"), ("milk", "oats")})


@pytest.mark.parametrize("least", [1, 40, 1000, 10**7])
def test_pairs_by_count_equal_a_comparison_of_all_pairs(spark, least):
    counts = {f"i{k}": k * k % 97 + 1 for k in range(60)}
    items = materialize_sized(spark.createDataFrame(list(counts.items()), "item string, n long"))
    found = [(r.a, r.b) for r in pairs_by_count(items, least).collect()]
    assert sorted(found) == sorted((a, b) for a, b in combinations(sorted(counts), 2) if counts[a] * counts[b] >= least)


def test_a_set_can_earn_enough_though_no_subset_does(spark):
    # Invented baskets: a, b and c earn 30 each and 90 together, of 300.
    rows = [(1, i, 30.0) for i in "abc"] + [(k, f"x{k}", 10.0) for k in range(2, 23)]
    lines = spark.createDataFrame(rows, "basket long, item string, value double")
    found = {"".join(r["itemset"]): (r.support_count, r.revenue) for r in high_value_itemsets(lines, 0.25).collect()}
    assert found == {"abc": (1, 90.0)}
    assert high_value_itemsets(lines.limit(0), 0.25).collect() == []
