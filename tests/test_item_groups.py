"""Groups of items from triangles of links, compared with a plain search over the same baskets."""

import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from basketminer.operators.groups import item_groups, triangle_groups
from basketminer.plans import pairs
from basketminer.plans.retail import CLOSED_RECEIPT_ITEMS_SQL
from tests.conftest import data_root
from tests.helpers import sql_rows


def plain_groups(baskets, n, least_count):
    single = Counter(i for b in baskets for i in b)
    both = Counter(p for b in baskets for p in combinations(sorted(b), 2))
    links = {p for p, c in both.items() if c > least_count and c * n > 2 * single[p[0]] * single[p[1]]}
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    triangles = [tuple(sorted((a, b, c))) for a, b in links for c in near[a] & near[b]]
    by_link, root = defaultdict(list), {t: t for t in triangles}

    def find(t):
        while root[t] != t:
            t = root[t]
        return t

    for t in root:
        for link in combinations(t, 2):
            by_link[link].append(t)
    for together in by_link.values():
        for t in together[1:]:
            root[find(t)] = find(together[0])
    groups = defaultdict(set)
    for t in root:
        groups[find(t)] |= set(t)
    return {tuple(sorted(g)): sum(len(g & b) >= 3 for b in baskets) for g in groups.values()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shopping_missions(spark, folder):
    tables = os.path.join(data_root(), folder)
    baskets = defaultdict(set)
    for basket, item in sql_rows(tables, CLOSED_RECEIPT_ITEMS_SQL)[1]:
        baskets[basket].add(item)
    n = sql_rows(tables, "SELECT count(*) FROM receipts WHERE status = 'closed'")[1][0][0]
    found = {tuple(r["items"]): r.support_count for r in pairs.shopping_missions(spark, tables).collect()}
    assert found == plain_groups(list(baskets.values()), n, max(5, n // 1000))


def test_a_common_item_does_not_connect_groups(spark):
    # Invented baskets of two purposes that share the milk, and a pair in no triangle.
    rows = [(["bread", "jam", "milk"],)] * 8 + [(["eggs", "flour", "milk"],)] * 8 + [(["nails", "wood"],)] * 8 + [([],)] * 30
    found = item_groups(spark.createDataFrame(rows, "items array<string>")).collect()
    assert sorted(map(tuple, found)) == [(["bread", "jam", "milk"], 3, 8), (["eggs", "flour", "milk"], 3, 8)]
    assert item_groups(spark.createDataFrame(rows[-3:], "items array<string>")).count() == 0


def test_a_long_strip_of_triangles_is_one_group(spark):
    strip = [(f"i{k:02d}", f"i{k + d:02d}") for k in range(40) for d in (1, 2)]
    found = triangle_groups(spark.createDataFrame(strip, "a string, b string")).select("label").distinct().count()
    assert found == 1
