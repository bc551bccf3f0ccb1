"""Purchase sequences against reference SQL and a search of every sequence."""

import os
from itertools import product

import pytest
from pyspark.sql import functions as F

from basketminer.operators.sequences import extensions, mine_sequences, sequence_rules
from basketminer.plans import sequences
from tests.conftest import data_root
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_purchase_sequence_rules(spark, folder):
    tables = os.path.join(data_root(), folder)
    assert_matches_sql(sequences.purchase_sequence_rules(spark, tables), tables, sequences.PURCHASE_SEQUENCE_RULES_SQL, folder)


# Invented visits as (customer, time, items): rebuys, two visits at the same time, and a customer who comes all the time.
VISITS = [(1, 1, "ab"), (1, 2, "a"), (1, 2, "c"), (1, 5, "b"), (2, 1, "a"), (2, 3, "ac"), (2, 4, "b"), (3, 7, "abc"),
          (4, 2, "b"), (4, 4, "a"), (4, 6, "c"), (4, 8, "a")] + [(5, t, "abcd"[t % 4]) for t in range(40)]


def supports(visits, sequence):
    """Whether the items can be found at rising times, each taken as early as possible."""
    now = -1
    for item in sequence:
        later = [t for t, items in visits if t > now and item in items]
        if not later:
            return False
        now = min(later)
    return True


@pytest.mark.parametrize("count_above", [1, 2])
def test_every_sequence_is_counted_once_per_customer(spark, count_above):
    rows = [(c, i, t) for c, t, items in VISITS for i in items]
    visits = spark.createDataFrame(rows + rows[:5] + [(1, None, 9), (None, "a", 1)], "customer long, item string, at long")
    levels = mine_sequences(visits, count_above)
    found = {tuple(r["sequence"]): r["support_count"] for level in levels.values() for r in level.df.collect()}
    by_customer = {c: [(t, items) for who, t, items in VISITS if who == c] for c in range(1, 6)}
    counts = {s: sum(supports(v, s) for v in by_customer.values()) for k in range(1, 5) for s in product("abcd", repeat=k)}
    assert found == {s: n for s, n in counts.items() if n > count_above}
    rules = {(tuple(r.antecedent), r.consequent): (r.support_count, r.antecedent_count) for r in sequence_rules(levels).collect()}
    assert rules == {(s[:-1], s[-1]): (n, found[s[:-1]]) for s, n in found.items() if len(s) > 1}


def test_no_sequences_without_visits(spark):
    levels = mine_sequences(spark.createDataFrame([], "customer long, item string, at long"), 0)
    assert [level.rows for level in levels.values()] == [0]


def test_extensions_are_checked_without_a_shuffle(spark, capsys):
    # Invented: one customer whose sequence [a] ended at 3, and who bought b until 5 and c until 3.
    ends = spark.sql("SELECT id AS customer, array('a') AS sequence, 3L AS at, map('b', struct(1L AS first, 5L AS last), "
                     "'c', struct(2L AS first, 3L AS last)) AS spans FROM range(1)")
    wanted = spark.createDataFrame([(["a"], item) for item in "abc"], "sequence array<string>, item string")
    found = extensions(ends, F.broadcast(wanted))
    assert [(r.customer, r["item"], r.span.first) for r in found.collect()] == [(0, "b", 1)]
    found.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
