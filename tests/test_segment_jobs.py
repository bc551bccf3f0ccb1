"""Segmented and alternative-basket jobs against DuckDB statements."""

import os

import pytest

from basketminer.plans import segments as S
from tests.helpers import assert_matches_sql

CASES = [
    (S.frequent_itemsets_by_store, S.FREQUENT_ITEMSETS_BY_STORE_SQL),
    (S.frequent_itemsets_by_month, S.FREQUENT_ITEMSETS_BY_MONTH_SQL),
    (S.rules_by_store_format, S.RULES_BY_STORE_FORMAT_SQL),
    (S.rules_by_channel, S.RULES_BY_CHANNEL_SQL),
    (S.rule_drift_between_years, S.RULE_DRIFT_BETWEEN_YEARS_SQL),
    (S.category_itemsets, S.CATEGORY_ITEMSETS_SQL),
    (S.member_history_itemsets, S.MEMBER_HISTORY_ITEMSETS_SQL),
    (S.session_add_itemsets, S.SESSION_ADD_ITEMSETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segment_job_matches_sql(spark, folder, job, sql):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(job(spark, tables), tables, sql, job.__name__)
