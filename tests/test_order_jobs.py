"""Order, event and hold-out jobs against DuckDB statements."""

import os

import pytest

from basketminer.plans import evaluation as E
from basketminer.plans import orders as O
from tests.helpers import assert_matches_sql

CASES = [
    (O.lineitem_mixed_itemsets, O.LINEITEM_MIXED_ITEMSETS_SQL),
    (O.lineitem_mixed_rules, O.LINEITEM_MIXED_RULES_SQL),
    (O.brand_itemsets_distinct, O.BRAND_ITEMSETS_DISTINCT_SQL),
    (O.brand_itemsets_with_repeats, O.BRAND_ITEMSETS_WITH_REPEATS_SQL),
    (O.user_day_event_itemsets, O.USER_DAY_EVENT_ITEMSETS_SQL),
    (E.rule_holdout_evaluation, E.RULE_HOLDOUT_EVALUATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_job_matches_sql(spark, folder, job, sql):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(job(spark, tables), tables, sql, job.__name__)


def test_documented_level_sizes(spark, sf001):
    sizes = sorted((r["k"], r["count"]) for r in O.lineitem_mixed_itemsets(spark, sf001).groupBy("k").count().collect())
    assert sizes == [(1, 70), (2, 399), (3, 980), (4, 788)]
    assert O.lineitem_mixed_rules(spark, sf001).count() == 2940
