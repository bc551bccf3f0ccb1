"""Frequent receipt itemsets, kept current month by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.functions.items import wall_clock
from basketminer.operators.refresh import add_batch, first_tracked
from basketminer.plans.retail import closed_receipt_baskets, receipts_with_status
from basketminer.runtime import keep
from basketminer.sources.attempts import read_version, read_versions, write_version
from basketminer.sources.tables import output_location

FIRST_MONTH = dt.date(2026, 1, 1)
DIVISOR = 100


def _number(month: dt.date) -> int:
    return month.year * 12 + month.month - 1


def refresh_itemsets(spark: SparkSession, tables_dir: str, base: str, first: dt.date = FIRST_MONTH,
                     through: dt.date | None = None, divisor: int = DIVISOR) -> DataFrame:
    """Brings the itemset table under ``base`` up to the month ``through`` and returns it.

    The first load takes the receipts opened before ``first``; then each calendar
    month is one step, which commits its baskets, its basket count and the
    itemset table, in this order. A run that stops goes on after the last month
    whose table was committed, so no receipt counts twice.
    """
    month = F.trunc("opened_at", "month")
    start = wall_clock(dt.datetime(first.year, first.month, 1))
    opened = receipts_with_status(spark, tables_dir).where(F.col("opened_at") >= start)
    # One value per calendar month.
    months = sorted(r["month"] for r in opened.select(month.alias("month")).distinct().collect())
    steps = [(_number(first) - 1, None), *((_number(m), m) for m in months if through is None or m <= through)]
    done = read_version(spark, f"{base}/itemsets")
    for number, day in steps:
        if done and number <= done[0]:
            continue
        where = month == F.lit(day) if day else F.col("opened_at") < start
        write_version(closed_receipt_baskets(spark, tables_dir, where=where).select("items"), f"{base}/baskets", number)
        batch = keep(read_version(spark, f"{base}/baskets", number)[1])
        before = read_version(spark, f"{base}/totals", done[0])[1].first()["n"] if done else 0
        n = before + batch.count()
        write_version(spark.createDataFrame([(n,)], "n long"), f"{base}/totals", number)
        if done:
            def earlier() -> DataFrame:
                return read_versions(spark, f"{base}/baskets", "items array<string>", F.col("version") < number).select("items")

            table = add_batch(done[1], batch, earlier, before // divisor, n // divisor, day)
        else:
            table = first_tracked(batch, n // divisor)
        write_version(table, f"{base}/itemsets", number)
        batch.unpersist()
        done = read_version(spark, f"{base}/itemsets")
    return done[1].where("frequent").select("itemset", "k", "support_count", "frequent_since")


def monthly_itemset_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Itemsets of 1 to 4 products on more than N/100 closed receipts, with the month since when they are."""
    return refresh_itemsets(spark, tables_dir, output_location(spark, "monthly_itemset_refresh", out_dir))


# Reference SQL (DuckDB) stating what the job above returns.
MONTHLY_ITEMSET_REFRESH_SQL = """
WITH r AS (SELECT receipt_id, CASE WHEN opened_at >= TIMESTAMP '2026-01-01' THEN date_trunc('month', opened_at)::DATE
                                   ELSE DATE '2025-12-01' END AS step FROM receipts WHERE status = 'closed'),
n AS (SELECT step, sum(count(*)) OVER (ORDER BY step) AS n FROM r GROUP BY step),
v AS MATERIALIZED (SELECT DISTINCT r.step, l.receipt_id AS b, replace(p.name, ' ', '') AS i
      FROM receipt_lines l JOIN products p ON p.product_id = l.product_id JOIN r ON r.receipt_id = l.receipt_id WHERE NOT l.voided),
sets AS (
  SELECT step, [i] AS itemset, 1 AS k FROM v
  UNION ALL SELECT a.step, [a.i, b.i], 2 FROM v a JOIN v b ON a.b = b.b AND a.i < b.i
  UNION ALL SELECT a.step, [a.i, b.i, c.i], 3 FROM v a JOIN v b ON a.b = b.b AND a.i < b.i JOIN v c ON c.b = b.b AND b.i < c.i
  UNION ALL SELECT a.step, [a.i, b.i, c.i, d.i], 4
            FROM v a JOIN v b ON a.b = b.b AND a.i < b.i JOIN v c ON c.b = b.b AND b.i < c.i JOIN v d ON d.b = c.b AND c.i < d.i),
c AS MATERIALIZED (SELECT itemset, k, step, count(*) AS n FROM sets GROUP BY ALL),
f AS (SELECT itemset, k, sum(n)::BIGINT AS support_count FROM c GROUP BY 1, 2 HAVING sum(n) > (SELECT max(n) // 100 FROM n)),
grid AS (SELECT f.itemset, n.step, sum(coalesce(c.n, 0)) OVER (PARTITION BY f.itemset ORDER BY n.step) > n.n // 100 AS frequent
         FROM f CROSS JOIN n LEFT JOIN c ON c.itemset = f.itemset AND c.step = n.step),
turned AS (SELECT *, lag(frequent) OVER (PARTITION BY itemset ORDER BY step) AS before FROM grid)
SELECT f.itemset, f.k, f.support_count, max(t.step) FILTER (WHERE t.frequent AND NOT t.before) AS frequent_since
FROM f JOIN turned t ON t.itemset = f.itemset GROUP BY 1, 2, 3"""
