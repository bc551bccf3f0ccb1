"""The monthly itemset table, also after a run that stopped while writing."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest

from basketminer.plans import refresh
from tests.helpers import assert_matches_sql

MONTHS = [dt.date(2025, 12, 1), dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 4, 1)]


def write_tables(spark, folder):
    """Invented receipts of four months; in each month other items are popular."""
    draw = random.Random(5)
    receipts, lines = [], []
    for number in range(160):
        month = MONTHS[number // 40]
        status = "open" if number % 19 == 0 else "closed"
        receipts.append((number, status, dt.datetime.combine(month, dt.time(8)) + dt.timedelta(hours=number % 40)))
        items = {draw.randrange(8) for _ in range(3)} | ({number // 40, number // 40 + 1} if draw.random() < 0.6 else set())
        lines += [(number, item, False) for item in items]
    tables = {"receipts": (receipts, "receipt_id long, status string, opened_at timestamp_ntz"),
              "receipt_lines": (lines + lines[:9], "receipt_id long, product_id long, voided boolean"),
              "products": ([(k, f"item {k}") for k in range(8)], "product_id long, name string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return receipts, lines


def expected_table(receipts, lines, divisor):
    baskets = {r: [] for r, status, _ in receipts if status == "closed"}
    for receipt, item, _ in lines:
        if receipt in baskets:
            baskets[receipt].append(f"item{item}")
    counts, frequent, since, n = Counter(), set(), {}, 0
    for month in MONTHS:
        new = [baskets[r] for r, status, opened in receipts if status == "closed" and opened.date().replace(day=1) == month]
        n += len(new)
        counts.update(s for items in new for k in range(1, 5) for s in combinations(sorted(items), k))
        now = {s for s, c in counts.items() if c > n // divisor}
        since = {s: since.get(s) if s in frequent else (None if month == MONTHS[0] else month) for s in now}
        frequent = now
    return {s: (counts[s], since[s]) for s in frequent}


def test_refresh_goes_on_after_a_failed_write(spark, scratch, monkeypatch):
    receipts, lines = write_tables(spark, scratch)
    write = refresh.write_version

    def fail(df, path, version, **options):
        if path.endswith("itemsets") and version % 12 == 1:
            df.limit(1).write.parquet(f"{path}/version={version}/attempt=stopped")
            raise OSError("stopped while writing")
        write(df, path, version, **options)

    monkeypatch.setattr(refresh, "write_version", fail)
    with pytest.raises(OSError):
        refresh.refresh_itemsets(spark, scratch, f"{scratch}/out", divisor=8)
    monkeypatch.setattr(refresh, "write_version", write)
    table = refresh.refresh_itemsets(spark, scratch, f"{scratch}/out", divisor=8)
    found = {tuple(r["itemset"]): (r.support_count, r.frequent_since) for r in table.collect()}
    expected = expected_table(receipts, lines, 8)
    assert found == expected and len({since for _, since in expected.values()}) > 2
    again = refresh.refresh_itemsets(spark, scratch, f"{scratch}/out", divisor=8)
    assert again.count() == len(expected)


def test_monthly_itemset_refresh_matches_sql(spark, sf001):
    assert_matches_sql(refresh.monthly_itemset_refresh(spark, sf001), sf001, refresh.MONTHLY_ITEMSET_REFRESH_SQL, "refresh")
