"""Operator tests on small hand-made baskets, with brute-force and second-implementation checks."""

import itertools
import os
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketminer import (
    association_rules,
    basket_combinations,
    canonicalize_baskets,
    frequent_itemsets,
    read_itemset_levels,
    relative_support,
    write_itemset_levels,
)
from basketminer.functions.items import percent_text, rule_line
from basketminer.sources.sinks import rule_report
from basketminer.sources.text import lines_to_baskets

# Ten small baskets made up for the tests, with spacing variants on purpose.
TINY = [
    "bread,jam,oat milk,tea",
    "tea,oat milk,jam,bread",
    "bread, jam, oatmilk, tea",
    "bread,jam,tea",
    "jam,bread",
    "bread,rice",
    "rice,tea",
    "bread,oat milk",
    "fig",
    "bread",
]


def baskets_of(spark, lines, distinct=True):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    return canonicalize_baskets(lines_to_baskets(df, "line"), distinct=distinct).select("items")


def as_dict(df):
    return {tuple(r.itemset): r.support_count for r in df.collect()}


def test_tiny_itemsets(spark):
    got = as_dict(frequent_itemsets(baskets_of(spark, TINY), count_above=2))
    expected = {
        ("bread",): 8, ("jam",): 5, ("oatmilk",): 4, ("tea",): 5,
        ("bread", "jam"): 5, ("bread", "oatmilk"): 4, ("bread", "tea"): 4, ("jam", "oatmilk"): 3,
        ("jam", "tea"): 4, ("oatmilk", "tea"): 3,
        ("bread", "jam", "oatmilk"): 3, ("bread", "jam", "tea"): 4, ("bread", "oatmilk", "tea"): 3,
        ("jam", "oatmilk", "tea"): 3, ("bread", "jam", "oatmilk", "tea"): 3,
    }
    assert got == expected


@pytest.mark.parametrize("pct,counts", [(0.25, (12, 24, 14)), (0.5, (10, 21, 13)), (0.75, (5, 9, 5))])
def test_tiny_rules_per_level(spark, pct, counts):
    itemsets = frequent_itemsets(baskets_of(spark, TINY), count_above=2)
    rules = association_rules(itemsets, pct, sizes=None)
    per_level = Counter(len(r.itemset) for r in rules.collect())
    assert (per_level[2], per_level[3], per_level[4]) == counts


def test_tiny_measures(spark):
    itemsets = frequent_itemsets(baskets_of(spark, TINY), count_above=2)
    rules = association_rules(itemsets, 0.25, sizes=(2,), n_baskets=10)
    row = rules.where((F.col("antecedent") == F.array(F.lit("jam"))) & (F.col("consequent") == F.array(F.lit("tea")))).first()
    assert row.confidence == pytest.approx(0.8)
    assert row.lift == pytest.approx(1.6)
    support = relative_support(itemsets, 10).where(F.col("itemset") == F.array(F.lit("jam"), F.lit("tea"))).first()
    assert support.support == pytest.approx(0.4)


EDGE_LINES = [
    ("b,a", ["a", "b"]),
    ("a,,b,", ["a", "b"]),
    ("a, ,b", ["", "a", "b"]),
    ("", []),
    ("a,a,b", ["a", "a", "b"]),
    ("ice tea,icetea", ["icetea", "icetea"]),
    ("A,a", ["A", "a"]),
    ("10,9", ["10", "9"]),
    ('"x,y",z', ['"x', 'y"', "z"]),
    ("a\tb,c", ["a\tb", "c"]),
    ("[p],q", ["[p]", "q"]),
    ("a,b\r", ["a", "b"]),
]


def test_tokenizing_edge_cases(spark):
    got = baskets_of(spark, [line for line, _ in EDGE_LINES], distinct=False).collect()
    assert [r.items for r in got] == [items for _, items in EDGE_LINES]


def test_repeats_counted_by_position(spark):
    got = as_dict(frequent_itemsets(baskets_of(spark, ["a,a,b"], distinct=False), count_above=0))
    assert got == {("a",): 2, ("b",): 1, ("a", "a"): 1, ("a", "b"): 2, ("a", "a", "b"): 1}


def test_pruning_changes_the_answer_with_repeats(spark):
    got = as_dict(frequent_itemsets(baskets_of(spark, ["a,a,a,b"], distinct=False), count_above=1))
    assert got == {("a",): 3, ("a", "a"): 3}


def test_threshold_on_final_count_only(spark):
    df = spark.createDataFrame([(["x"],)] * 120, "items array<string>").repartition(2)
    assert as_dict(frequent_itemsets(df, count_above=100)) == {("x",): 120}


def test_no_baskets_gives_empty_table(spark):
    df = spark.createDataFrame([], "items array<string>")
    out = frequent_itemsets(df, count_above=0)
    assert out.count() == 0
    assert out.columns == ["itemset", "k", "support_count"]


def test_combinations_by_position(spark):
    df = spark.createDataFrame([(["a", "a", "b"],), (["c"],)], "items array<string>")
    got = sorted(tuple(r.itemset) for r in basket_combinations(df, 2).collect())
    assert got == [("a", "a"), ("a", "b"), ("a", "b")]


def brute_force(baskets, m, max_k, distinct):
    baskets = [sorted(set(b)) if distinct else sorted(b) for b in baskets]
    levels = {1: {(x,): c for x, c in Counter(x for b in baskets for x in b).items() if c > m}}
    for k in range(2, max_k + 1):
        counts = Counter()
        for b in baskets:
            for combo in itertools.combinations(b, k):
                if all(combo[:j] + combo[j + 1:] in levels[k - 1] for j in range(k)):
                    counts[combo] += 1
        levels[k] = {s: c for s, c in counts.items() if c > m}
    return {s: c for level in levels.values() for s, c in level.items()}


ITEMS = st.sampled_from(["a", "b", "c", "d", "B", "é", "é", "10", "9"])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(baskets=st.lists(st.lists(ITEMS, max_size=6), max_size=25), m=st.integers(0, 3),
       distinct=st.booleans())
def test_mining_matches_brute_force(spark, baskets, m, distinct):
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    if distinct:
        df = df.withColumn("items", F.array_sort(F.array_distinct("items")))
    else:
        df = df.withColumn("items", F.array_sort("items"))
    assert as_dict(frequent_itemsets(df, count_above=m, max_size=4)) == brute_force(baskets, m, 4, distinct)


def test_matches_fpgrowth(spark):
    from pyspark.ml.fpm import FPGrowth

    from basketminer.plans.orders import order_baskets
    baskets = order_baskets(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), ["p_type", "p_name"])
    n = baskets.count()
    m = n // 100
    ours = as_dict(frequent_itemsets(baskets, m, max_size=4))
    model = FPGrowth(itemsCol="items", minSupport=(m + 0.5) / n).fit(baskets)
    theirs = {tuple(sorted(r["items"])): r["freq"] for r in model.freqItemsets.collect() if len(r["items"]) <= 4}
    assert ours == theirs


def test_mining_plan_has_no_python_or_cartesian(spark):
    from basketminer.operators.mining import next_level
    df = baskets_of(spark, TINY)
    plan = next_level(df, frequent_itemsets(df, 2, max_size=1), 2, 2)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_rule_percentages_print_as_float32(spark):
    df = spark.createDataFrame([(101, 249), (101, 396), (101, 382)], "s long, a long")
    assert [r[0] for r in df.select(percent_text("s", "a")).collect()] == ["40.56225", "25.50505", "26.439793"]


def test_rule_report_order_and_format(spark):
    rows = [(["chocolate"], 1, 900), (["eggs"], 1, 800), (["mineralwater"], 1, 1700),
            (["chocolate", "eggs"], 2, 249), (["chocolate", "mineralwater"], 2, 396),
            (["eggs", "mineralwater"], 2, 382), (["chocolate", "eggs", "mineralwater"], 3, 101)]
    itemsets = spark.createDataFrame(rows, "itemset array<string>, k int, support_count bigint")
    report = rule_report(association_rules(itemsets, 0.25, sizes=(3,))).orderBy("rank").collect()
    assert [r.line for r in report] == [
        "[chocolate, eggs]==>[mineralwater][40.56225]",
        "[chocolate, mineralwater]==>[eggs][25.50505]",
        "[eggs, mineralwater]==>[chocolate][26.439793]",
    ]
    assert [r.rank for r in report] == [1, 2, 3]


def test_level_text_round_trip_sets_aside_unprintable(spark, scratch):
    rows = [(["a"], 1, 5), (["a\tb"], 1, 4), (["a", "b1"], 2, 3), (["a", "b"], 2, 3), (["[x]", "y"], 2, 2)]
    itemsets = spark.createDataFrame(rows, "itemset array<string>, k int, support_count bigint")
    unprintable = write_itemset_levels(itemsets, scratch + "/level", max_size=3)
    assert sorted(tuple(r.itemset) for r in unprintable.collect()) == [("[x]", "y"), ("a\tb",)]
    lines = [r.value for r in spark.read.text(scratch + "/level2").collect()]
    assert lines == ["[a, b1]\t3", "[a, b]\t3"]
    assert spark.read.text(scratch + "/level3").count() == 0
    back = as_dict(read_itemset_levels(spark, scratch + "/level", (1, 2, 3)))
    assert back == {("a",): 5, ("a", "b1"): 3, ("a", "b"): 3}


def test_level_reader_fails_loudly(spark, scratch):
    with pytest.raises(Exception):
        read_itemset_levels(spark, scratch + "/missing", (1,)).collect()
    spark.createDataFrame([("x\tmany",)], "value string").write.text(scratch + "/bad1")
    with pytest.raises(Exception):
        read_itemset_levels(spark, scratch + "/bad", (1,)).collect()


def test_rule_with_missing_subset_fails(spark):
    itemsets = spark.createDataFrame([(["a", "b"], 2, 3), (["a"], 1, 4)],
                                     "itemset array<string>, k int, support_count bigint")
    with pytest.raises(Exception):
        association_rules(itemsets, 0.25, sizes=(2,)).collect()


def test_rule_line_format(spark):
    df = spark.createDataFrame([(["a", "b"], ["c"], 1, 4)], "x array<string>, y array<string>, s long, a long")
    assert df.select(rule_line("x", "y", "s", "a")).first()[0] == "[a, b]==>[c][25.0]"


def test_result_ignores_row_order_and_partitioning(spark):
    df = baskets_of(spark, TINY * 7)
    one = as_dict(frequent_itemsets(df.coalesce(1), count_above=4))
    many = as_dict(frequent_itemsets(df.repartition(7).orderBy(F.rand(3)), count_above=4))
    assert one == many
    assert one[("bread",)] == 56


@pytest.mark.parametrize("distinct", [True, False])
def test_trimming_rare_items_keeps_counts(spark, distinct):
    # Made-up baskets: common items plus one unique rare item each, and repeats.
    baskets = [["a", "b", "c", f"rare{i}", f"rare{i}x"] + (["a"] if i % 3 == 0 else []) for i in range(30)]
    baskets += [["a", "c", f"odd{i}"] for i in range(10)]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    df = df.withColumn("items", F.array_sort(F.array_distinct("items") if distinct else F.col("items")))
    assert as_dict(frequent_itemsets(df, count_above=5)) == brute_force(baskets, 5, 4, distinct)


def test_recommendations_match_brute_force(spark):
    from basketminer.operators.mining import mine_levels, union_levels
    from basketminer.operators.recommend import recommend

    mined = baskets_of(spark, TINY)
    levels = mine_levels(mined, 2, 4)
    rules = association_rules(union_levels(levels), 0.25, sizes=None, single_consequent=True).select(
        "antecedent", "consequent", "confidence")
    rule_rows = [(set(r.antecedent), r.consequent[0], r.confidence) for r in rules.collect()]
    # Made-up open baskets, one of them empty of known items.
    open_baskets = [(1, ["bread"]), (2, ["jam", "tea"]), (3, ["oatmilk", "rice"]), (4, ["fig"])]
    df = spark.createDataFrame(open_baskets, "basket_id int, items array<string>")
    got = {(r.basket_id, r.rank): (r.item, round(r.score, 9))
           for r in recommend(df, rules, levels, ["basket_id"], n=3).collect()}
    expected = {}
    for basket_id, items in open_baskets:
        scores = {}
        for antecedent, item, confidence in rule_rows:
            if antecedent <= set(items) and item not in items:
                scores[item] = max(scores.get(item, 0.0), confidence)
        ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        for rank, (item, score) in enumerate(ranked, start=1):
            expected[(basket_id, rank)] = (item, round(score, 9))
    assert got == expected
    assert any(key[0] == 3 for key in got)


def test_canonicalize_keeps_items_with_commas(spark):
    baskets = spark.createDataFrame([(["salt, fine", "rye", None],)], "items array<string>")
    assert canonicalize_baskets(baskets).first().items == ["rye", "salt,fine"]
