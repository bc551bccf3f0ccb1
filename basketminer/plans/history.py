"""A dated history of the published rules: when each came into force and when it lapsed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.operators.mining import mine_windows, union_levels
from basketminer.operators.rules import association_rules
from basketminer.plans.retail import CLOSED_RECEIPT_ITEMS_SQL, closed_receipt_baskets
from basketminer.plans.sqlgen import segmented_itemset_ctes, segmented_rule_ctes
from basketminer.runtime import materialize
from basketminer.sources.attempts import read_version, write_version
from basketminer.sources.tables import output_location

FIRST_REFRESH, LAST_REFRESH = dt.date(2025, 7, 1), dt.date(2026, 7, 1)
WINDOW_MONTHS = 6
RULE = ["antecedent", "consequent"]
HISTORY_SCHEMA = ("antecedent array<string>, consequent array<string>, valid_from date, valid_to date, "
                  "first_confidence double, last_confidence double")


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [dt.date(m // 12, m % 12 + 1, 1) for m in months]


def _number(day: dt.date) -> int:
    return day.year * 12 + day.month - 1


def rules_before(spark: SparkSession, tables_dir: str, days: list[dt.date]) -> DataFrame:
    """The rules of the six calendar months before each of the given month starts, which is their ``window``."""
    windows = spark.createDataFrame([(day,) for day in days], "window date").select(
        "window", F.explode(F.sequence(F.add_months("window", -WINDOW_MONTHS), F.add_months("window", -1), F.expr("INTERVAL 1 MONTH"))).alias("part"))
    baskets = closed_receipt_baskets(spark, tables_dir, ["receipt_id", "opened_at"])
    levels = mine_windows(baskets.select(F.trunc("opened_at", "month").alias("part"), "items"), windows, 100, 3)
    return association_rules(union_levels(levels, ["window"]), 0.25, sizes=(2, 3), segment_cols=["window"])


def record_rules(history: DataFrame, rules: DataFrame, day: dt.date) -> DataFrame:
    """The history after a refresh at ``day`` found these rules (antecedent, consequent, confidence) in force.

    A rule in force before and now goes on, one that is missing lapses at ``day``,
    and any other begins a new row. Lapsed rows never change.
    """
    found = rules.select(*RULE, F.col("confidence").alias("_now"))
    in_force = history.where("valid_to IS NULL").join(found, RULE, "full")
    new, day = F.col("valid_from").isNull(), F.lit(day)
    return history.where("valid_to IS NOT NULL").unionByName(in_force.select(
        *RULE, F.coalesce("valid_from", day).alias("valid_from"), F.when(F.col("_now").isNull(), day).alias("valid_to"),
        F.when(new, F.col("_now")).otherwise(F.col("first_confidence")).alias("first_confidence"),
        F.coalesce("_now", "last_confidence").alias("last_confidence")))


def refresh_history(spark: SparkSession, tables_dir: str, base: str, first: dt.date = FIRST_REFRESH,
                    last: dt.date = LAST_REFRESH) -> DataFrame:
    """Applies the refreshes at the month starts from ``first`` to ``last`` that ``base`` lacks, in order.

    Each takes the rules of the closed receipts of the six calendar months before
    it and commits the history as a new version, whose rows without ``valid_to``
    are the rules in force. A run that stops goes on after the last committed
    refresh. The six months of successive refreshes overlap, so all that are due
    are mined together.
    """
    done = read_version(spark, base)
    due = [day for day in month_starts(first, last) if not done or _number(day) > done[0]]
    if due:
        rules = materialize(rules_before(spark, tables_dir, due))
    for day in due:
        history = done[1] if done else spark.createDataFrame([], HISTORY_SCHEMA)
        write_version(record_rules(history, rules.where(F.col("window") == F.lit(day)), day), base, _number(day))
        done = read_version(spark, base, _number(day))
    return done[1]


def rule_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """When each receipt rule of two or three products (N/100 receipts, 25 %) was in force, by monthly refreshes."""
    return refresh_history(spark, tables_dir, output_location(spark, "rule_history", out_dir))


# Reference SQL (DuckDB) stating what the job above returns.
_WINDOWS = """(SELECT r.receipt_id, d::DATE AS d FROM receipts r
 JOIN (SELECT unnest(generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH)) AS d) w
   ON r.opened_at < d AND r.opened_at >= d - INTERVAL 6 MONTH WHERE r.status = 'closed')"""

RULE_HISTORY_SQL = f"""
WITH {segmented_itemset_ctes(
    f"SELECT w.d AS seg, concat(i.basket, ' ', w.d) AS basket, i.item FROM ({CLOSED_RECEIPT_ITEMS_SQL}) i JOIN {_WINDOWS} w ON w.receipt_id = i.basket",
    f"SELECT d AS seg, count(*) AS n, count(*) // 100 AS m FROM {_WINDOWS} GROUP BY d", 3)}{segmented_rule_ctes((2, 3))},
runs AS (SELECT *, seg - to_months((row_number() OVER (PARTITION BY antecedent, consequent ORDER BY seg))::INTEGER) AS run
         FROM rules WHERE 4 * support_count > antecedent_count)
SELECT antecedent, consequent, min(seg) AS valid_from,
       CASE WHEN max(seg) < DATE '2026-07-01' THEN (max(seg) + INTERVAL 1 MONTH)::DATE END AS valid_to,
       arg_min(confidence, seg) AS first_confidence, arg_max(confidence, seg) AS last_confidence
FROM runs GROUP BY antecedent, consequent, run"""
