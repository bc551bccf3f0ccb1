"""Selected rules and itemsets against reference SQL and plain loops."""

import os
import random
from itertools import combinations

import pytest

from basketminer.operators.mining import frequent_itemsets_sized
from basketminer.operators.selection import itemsets_of_rare_items, representative_rules
from basketminer.plans import segments, selection
from tests.conftest import data_root
from tests.helpers import assert_matches_sql

CASES = [
    (selection.rule_lift_above, selection.RULE_LIFT_ABOVE_SQL),
    (selection.representative_rules, selection.REPRESENTATIVE_RULES_SQL),
    (selection.rare_product_itemsets, selection.RARE_PRODUCT_ITEMSETS_SQL),
    (segments.member_item_rules, segments.MEMBER_ITEM_RULES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql):
    tables = os.path.join(data_root(), "odd")
    assert_matches_sql(job(spark, tables), tables, sql, job.__name__)


# Invented baskets in which some items nearly always come together.
DRAW = random.Random(11)
BASKETS = [{i for i in "abcdef" if DRAW.random() < 0.5} | ({"x", "y"} if k % 9 == 0 else set()) | ({"z"} if k % 18 == 0 else set())
           for k in range(90)]


def held(items):
    return sum(set(items) <= b for b in BASKETS)


def test_itemsets_of_rare_items(spark):
    rows = [(k, i) for k, b in enumerate(BASKETS) for i in b]
    lines = spark.createDataFrame(rows + rows[:20], "basket long, item string")
    found = {"".join(r["itemset"]): (r.k, r.support_count, r.rarest_count) for r in itemsets_of_rare_items(lines, least=3).collect()}
    sets = {"".join(s): (k, held(s), min(map(held, s))) for k in (2, 3, 4) for s in combinations("abcdefxyz", k)}
    assert found == {s: v for s, v in sets.items() if v[1] > 3 and 2 * v[1] > v[2]} and "xyz" in found
    assert itemsets_of_rare_items(lines.limit(0)).count() == 0


@pytest.mark.parametrize("confidence", ["0.25", "0.6"])
def test_every_strong_rule_is_covered_by_one_that_is_not(spark, confidence):
    baskets = spark.createDataFrame([(sorted(b),) for b in BASKETS], "items array<string>")
    found = {("".join(r.antecedent), "".join(sorted(r.antecedent + r.consequent))) for r in
             representative_rules(frequent_itemsets_sized(baskets, 4, None), confidence).collect()}
    sets = [s for k in range(1, 10) for s in combinations("abcdefxyz", k) if held(s) > 4]
    strong = {("".join(x), "".join(s)) for s in sets for k in range(1, len(s)) for x in combinations(s, k)
              if held(s) > float(confidence) * held(x) + 1e-9}
    covers = lambda a, b: a != b and set(a[0]) <= set(b[0]) and set(a[1]) >= set(b[1])
    assert found == {b for b in strong if not any(covers(a, b) for a in strong)} and found
