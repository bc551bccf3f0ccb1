"""The dated rule history: each step on invented rules, and all refreshes against reference SQL."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest

from basketminer.operators.mining import mine_windows
from basketminer.plans import history
from basketminer.runtime import BROADCAST_BUDGET_CONF
from tests.helpers import assert_matches_sql


def test_rules_begin_go_on_lapse_and_come_back(spark):
    # Invented rules in force at four month starts, with their confidence.
    months = history.month_starts(dt.date(2025, 11, 1), dt.date(2026, 2, 1))
    found = [{"a": 0.5}, {"a": 0.6, "b": 0.3}, {"b": 0.4}, {"a": 0.7, "b": 0.4}]
    table = spark.createDataFrame([], history.HISTORY_SCHEMA)
    for day, rules in zip(months, found):
        rows = [([x], ["z"], c) for x, c in rules.items()]
        table = history.record_rules(table, spark.createDataFrame(rows, "antecedent array<string>, consequent array<string>, confidence double"), day)
    rows = sorted((r.antecedent[0], months.index(r.valid_from), r.valid_to and months.index(r.valid_to), r.first_confidence, r.last_confidence)
                  for r in table.collect())
    assert rows == [("a", 0, 2, 0.5, 0.6), ("a", 3, None, 0.7, 0.7), ("b", 1, None, 0.3, 0.4)]


def test_rule_history_goes_on_where_it_stopped(spark, sf001, scratch):
    history.refresh_history(spark, sf001, scratch, last=dt.date(2026, 2, 1))
    assert_matches_sql(history.refresh_history(spark, sf001, scratch), sf001, history.RULE_HISTORY_SQL, "history")


def test_refreshes_that_are_due_are_mined_together(spark, sf0001, scratch, monkeypatch):
    calls, mine = [], history.mine_windows
    monkeypatch.setattr(history, "mine_windows", lambda *args: calls.append(args) or mine(*args))
    history.refresh_history(spark, sf0001, scratch, last=dt.date(2025, 9, 1))
    history.refresh_history(spark, sf0001, scratch, last=dt.date(2025, 9, 1))
    assert len(calls) == 1


@pytest.mark.parametrize("budget", ["10m", "1"])
def test_overlapping_windows_are_mined_as_if_alone(spark, budget):
    # Invented baskets of five parts; b, c and d are popular in the later ones only, and one part is in no window.
    draw = random.Random(3)
    rows = [(part, sorted(x for x in "abcdefgh" if draw.random() < (0.8 if x in "bcd" and part > 1 else 0.3))) for part in range(5) for _ in range(40)]
    parts = {"early": (0, 1, 2), "late": (2, 3), "none": (9,)}
    windows = spark.createDataFrame([(w, p) for w, ps in parts.items() for p in ps], "window string, part long")
    spark.conf.set(BROADCAST_BUDGET_CONF, budget)
    try:
        levels = mine_windows(spark.createDataFrame(rows, "part long, items array<string>"), windows, 5, 3)
        found = {(r.window, tuple(r.itemset)): r.support_count for level in levels.values() for r in level.df.collect()}
    finally:
        spark.conf.unset(BROADCAST_BUDGET_CONF)
    expected = {}
    for window, members in parts.items():
        baskets = [items for part, items in rows if part in members]
        counts = Counter(s for items in baskets for k in (1, 2, 3) for s in combinations(items, k))
        expected |= {(window, s): n for s, n in counts.items() if n > len(baskets) // 5}
    assert found == expected and len({len(s) for _, s in found}) == 3
