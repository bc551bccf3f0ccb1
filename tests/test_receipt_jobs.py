"""Receipt jobs against brute-force DuckDB statements on the sf0.01 and odd tables."""

import pytest
from pyspark.ml.fpm import FPGrowth

from basketminer.plans import receipts as R
from basketminer.plans.retail import closed_receipt_baskets
from tests.helpers import assert_matches_sql, assert_same_rows, spark_rows

CASES = [
    (R.receipt_baskets, R.RECEIPT_BASKETS_SQL),
    (R.receipt_baskets_with_repeats, R.RECEIPT_BASKETS_WITH_REPEATS_SQL),
    (R.frequent_itemsets_receipts, R.FREQUENT_ITEMSETS_RECEIPTS_SQL),
    (R.frequent_items, R.FREQUENT_ITEMS_SQL),
    (R.relative_support_receipts, R.RELATIVE_SUPPORT_SQL),
    (R.association_rules_receipts, R.ASSOCIATION_RULES_RECEIPTS_SQL),
    (R.receipt_rules, R.RECEIPT_RULES_SQL),
    (R.rule_confidence_all_splits, R.RULE_CONFIDENCE_ALL_SPLITS_SQL),
    (R.rules_above_confidence, R.RULES_ABOVE_CONFIDENCE_SQL),
    (R.rules_from_selected_levels, R.RULES_FROM_SELECTED_LEVELS_SQL),
    (R.receipt_rule_splits, R.RULE_SPLITS_SQL),
    (R.rules_with_hot_item, R.RULES_WITH_HOT_ITEM_SQL),
    (R.pair_counts, R.PAIR_COUNTS_SQL),
    (R.basket_pair_occurrences, R.BASKET_PAIR_OCCURRENCES_SQL),
    (R.prune_candidate_triples, R.PRUNE_CANDIDATE_TRIPLES_SQL),
    (R.next_level_from_pairs, R.NEXT_LEVEL_FROM_PAIRS_SQL),
    (R.basket_width_histogram, R.BASKET_WIDTH_HISTOGRAM_SQL),
    (R.support_threshold_sweep, R.SUPPORT_THRESHOLD_SWEEP_SQL),
    (R.maximal_frequent_itemsets, R.MAXIMAL_FREQUENT_ITEMSETS_SQL),
    (R.closed_frequent_itemsets, R.CLOSED_FREQUENT_ITEMSETS_SQL),
    (R.threshold_for_itemset_budget, R.THRESHOLD_FOR_ITEMSET_BUDGET_SQL),
    (R.top_rules_per_consequent, R.TOP_RULES_PER_CONSEQUENT_SQL),
    (R.recommend_for_open_receipts, R.RECOMMEND_FOR_OPEN_RECEIPTS_SQL),
    (R.write_rule_text, R.WRITE_RULE_TEXT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_receipt_job_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql, job.__name__)


@pytest.mark.parametrize("job,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_receipt_job_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql, job.__name__)


def test_unbounded_mining_includes_every_subset(spark, sf001):
    rows = {tuple(r.itemset): r.support_count for r in R.frequent_itemsets_unbounded(spark, sf001).collect()}
    assert rows
    for items, count in rows.items():
        for i in range(len(items)):
            sub = items[:i] + items[i + 1:]
            if sub:
                assert rows[sub] >= count


def test_unbounded_mining_matches_fpgrowth(spark, sf001):
    baskets = closed_receipt_baskets(spark, sf001).select("items").cache()
    n = baskets.count()
    # FPGrowth keeps counts from the share times n, rounded up: here one more than n // 100.
    model = FPGrowth(itemsCol="items", minSupport=(n // 100 + 0.5) / n).fit(baskets)
    expected = [(sorted(r["items"]), len(r["items"]), r["freq"]) for r in model.freqItemsets.collect()]
    mined = R.frequent_itemsets_unbounded(spark, sf001)
    assert_same_rows(spark_rows(mined, ["itemset", "k", "support_count"]), expected, "itemsets of every size")


def test_member_recommendations_skip_bought_items(spark, sf001):
    from tests.helpers import sql_rows
    recs = R.member_next_basket_recommendations(spark, sf001).collect()
    assert recs
    bought = {}
    for member, item in sql_rows(sf001, """
        SELECT DISTINCT r.member_id, replace(p.name, ' ', '') FROM receipt_lines l
        JOIN products p ON p.product_id = l.product_id JOIN receipts r ON r.receipt_id = l.receipt_id
        WHERE NOT l.voided AND r.status = 'closed' AND r.member_id IS NOT NULL""")[1]:
        bought.setdefault(member, set()).add(item)
    per_member = {}
    for r in recs:
        assert r.item not in bought[r.member_id]
        assert 1 <= r.rank <= 3
        per_member.setdefault(r.member_id, []).append((r.rank, r.score))
    for ranks in per_member.values():
        ranks.sort()
        assert [rank for rank, _ in ranks] == list(range(1, len(ranks) + 1))
        assert all(a[1] >= b[1] for a, b in zip(ranks, ranks[1:]))


def test_member_recommendations_match_brute_force(spark, sf0001):
    rules = [(set(r["antecedent"]), r["consequent"][0], r["confidence"])
             for r in R.association_rules_receipts(spark, sf0001).collect() if len(r["consequent"]) == 1]
    bought = {}
    for r in closed_receipt_baskets(spark, sf0001, ["receipt_id", "member_id"]).collect():
        if r["member_id"] is not None:
            bought.setdefault(r["member_id"], set()).update(r["items"])
    expected = []
    for member, items in bought.items():
        scores = {}
        for antecedent, item, confidence in rules:
            if antecedent <= items and item not in items:
                scores[item] = max(confidence, scores.get(item, 0))
        best = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:3]
        expected += [(member, rank, item, score) for rank, (item, score) in enumerate(best, 1)]
    assert expected
    assert_same_rows(spark_rows(R.member_next_basket_recommendations(spark, sf0001)), expected, "member recommendations")
