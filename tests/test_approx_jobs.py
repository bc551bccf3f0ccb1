"""Approximate jobs checked against exact counts within their stated bounds."""

import os

from basketminer.plans import approx as A
from tests.conftest import data_root
from tests.helpers import sql_rows


def _n_closed(tables):
    return sql_rows(tables, "SELECT count(*) FROM receipts WHERE status = 'closed'")[1][0][0]


def test_frequent_items_within_error(spark, sf001):
    n = _n_closed(sf001)
    m, e = n // 100, 0.001 * n
    true = dict(sql_rows(sf001, A.TRUE_ITEM_COUNTS_SQL)[1])
    got = {r.item: r.est_count for r in A.approx_frequent_items(spark, sf001).collect()}
    for item, c in true.items():
        if c > m + e:
            assert item in got
        if c <= m - e:
            assert item not in got
    for item, est in got.items():
        assert abs(est - true[item]) <= e


def test_distinct_members_within_five_percent(spark, sf001):
    true = dict(sql_rows(sf001, A.TRUE_DISTINCT_MEMBERS_SQL)[1])
    got = {r.item: r.n_members for r in A.approx_distinct_members_per_item(spark, sf001).collect()}
    assert set(got) == set(true)
    for item, n in true.items():
        assert abs(got[item] - n) <= 0.05 * n


def test_sampled_pairs_within_bounds(spark, sf001):
    m = _n_closed(sf001) // 100
    true = {tuple(k): c for k, c in sql_rows(sf001, A.TRUE_PAIR_COUNTS_SQL)[1]}
    got = {tuple(r.itemset): r.est_count for r in A.sampled_frequent_pairs(spark, sf001).collect()}
    for pair, c in true.items():
        if c > 1.2 * m:
            assert pair in got
        if c < 0.8 * m:
            assert pair not in got
    for pair, est in got.items():
        assert abs(est - true[pair]) <= 0.2 * true[pair]


def test_width_quantiles_within_rank_error(spark, sf001):
    widths = [r[0] for r in sql_rows(sf001, A.TRUE_WIDTHS_SQL)[1]]
    n = len(widths)
    got = {r.q: r.width for r in A.approx_basket_width_quantiles(spark, sf001).collect()}
    assert sorted(got) == list(A.WIDTH_QUANTILES)
    for q, w in got.items():
        assert sum(1 for x in widths if x < w) <= (q + 0.005) * n
        assert sum(1 for x in widths if x <= w) >= (q - 0.005) * n


def test_sample_filter_is_deterministic(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "receipt_id")
    a = df.where(A.sample_filter("receipt_id", 0.1)).count()
    b = df.where(A.sample_filter("receipt_id", 0.1)).count()
    assert a == b
    assert 1500 < a < 2500


def test_all_frequent_items_of_wide_baskets_are_reported(spark):
    # Invented baskets that share more items than a sketch reports by default.
    items = [f"i{k}" for k in range(6000)]
    baskets = spark.createDataFrame([(items,)] * 3 + [(["rare"],), ([],)], "items array<string>")
    for most_tracked in (A.MOST_TRACKED, 100):
        found = {r.item: r.est_count for r in A.approx_item_counts(baskets, 4, most_tracked=most_tracked).collect()}
        assert found == dict.fromkeys(items, 3)
    assert A.approx_item_counts(baskets.limit(0), 4).count() == 0


def test_sampled_pairs_below_full_rate(spark):
    tables, tolerance = os.path.join(data_root(), "sf0.1"), 0.5
    m = _n_closed(tables) // 100
    assert A.rate_for_absolute_error((1 - tolerance) * m, tolerance * (1 - tolerance) * m) < 0.8
    true = {tuple(k): c for k, c in sql_rows(tables, A.TRUE_PAIR_COUNTS_SQL)[1]}
    got = {tuple(r.itemset): r.est_count for r in A.sampled_frequent_pairs(spark, tables, tolerance).collect()}
    assert all(pair in got for pair, c in true.items() if c > (1 + tolerance) * m)
    assert all(true[pair] > (1 - tolerance) * m and abs(est - true[pair]) <= tolerance * true[pair] for pair, est in got.items())
