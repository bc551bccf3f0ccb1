"""Mining separate basket populations in one job: per store, month, store
format or period, and baskets one level up (categories), per member or per
cart session.

Segmented jobs do not loop over segments on the driver. The segment column
travels with every basket, count and join key, each segment gets its own
threshold from a small table (one row per segment, broadcast after it is
measured), and all segments are mined by the same passes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.functions.items import wall_clock
from basketminer.operators.baskets import baskets_from_rows
from basketminer.operators.mining import mine_counted, mine_levels, union_levels
from basketminer.operators.rules import association_rules
from basketminer.plans.retail import (
    baskets_for,
    closed_receipt_baskets,
    mine_baskets,
    product_items,
    qualifying_lines,
    receipts_with_status,
)
from basketminer.plans.sqlgen import (
    frequent_itemsets_sql,
    rules_sql,
    segmented_itemset_ctes,
    segmented_rule_ctes,
)
from basketminer.runtime import keep, materialize_sized
from basketminer.sources.tables import read_table


def segment_thresholds(baskets: DataFrame, segment: str, divisor: int, floor: int = 0):
    """Per segment: n_baskets and count_above = max(floor, n_baskets // divisor), measured."""
    counts = baskets.groupBy(segment).agg(F.count(F.lit(1)).alias("n_baskets"))
    table = counts.select(segment, "n_baskets",
                          F.greatest(F.lit(floor), F.floor(F.col("n_baskets") / divisor)).cast("long")
                          .alias("count_above"))
    return materialize_sized(table)


def mine_segments(baskets: DataFrame, segment: str, divisor: int, floor: int, max_size: int):
    """Frequent itemsets of every segment of ``baskets`` under its own threshold."""
    baskets = keep(baskets.select(segment, "items"))
    thresholds = segment_thresholds(baskets, segment, divisor, floor)
    levels = mine_levels(baskets, thresholds, max_size, segment_cols=[segment])
    baskets.unpersist()
    return union_levels(levels, [segment]), thresholds


def frequent_itemsets_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Itemsets of 1-3 products per store, above max(10, N_s / 50) of the store's closed receipts."""
    baskets = closed_receipt_baskets(spark, tables_dir, ["receipt_id", "store_id"])
    itemsets, thresholds = mine_segments(baskets, "store_id", 50, 10, 3)
    return itemsets.df.join(thresholds.for_join().select("store_id", "n_baskets"), "store_id").select(
        "store_id", "itemset", "k", "support_count", "n_baskets")


def frequent_itemsets_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Itemsets of 1-4 products per calendar month of opening, above max(10, N_month / 100)."""
    baskets = closed_receipt_baskets(spark, tables_dir, ["receipt_id", "opened_at"]).withColumn(
        "month", F.trunc(F.to_date("opened_at"), "month"))
    itemsets, thresholds = mine_segments(baskets, "month", 100, 10, 4)
    return itemsets.df.join(thresholds.for_join().select("month", "n_baskets"), "month").select(
        "month", "itemset", "k", "support_count", "n_baskets")


def rules_by_store_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level-2 and level-3 rules above 25 % mined separately per store format."""
    stores = read_table(spark, tables_dir, "stores").select("store_id", "format")
    baskets = closed_receipt_baskets(spark, tables_dir, ["receipt_id", "store_id"]).join(stores, "store_id")
    itemsets, thresholds = mine_segments(baskets, "format", 100, 10, 3)
    rules = association_rules(itemsets, 0.25, sizes=(2, 3), n_baskets=thresholds,
                              segment_cols=["format"])
    return rules.select("format", "antecedent", "consequent", "support_count", "confidence", "lift")


def rules_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level-2 and level-3 rules above 25 % mined separately per sales channel.

    Till, self-checkout, app and web baskets differ; each channel gets its own
    threshold max(10, N_c / 100) and its own N for lift, so a pattern of the
    smaller online channels is not drowned by the tills.
    """
    baskets = closed_receipt_baskets(spark, tables_dir, ["receipt_id", "channel"])
    itemsets, thresholds = mine_segments(baskets, "channel", 100, 10, 3)
    rules = association_rules(itemsets, 0.25, sizes=(2, 3), n_baskets=thresholds,
                              segment_cols=["channel"])
    return rules.select("channel", "antecedent", "consequent", "support_count", "confidence", "lift")


DRIFT_PERIODS = {
    "a": (dt.datetime(2025, 1, 1), dt.datetime(2025, 7, 1)),
    "b": (dt.datetime(2026, 1, 1), dt.datetime(2026, 7, 1)),
}


def rule_drift_between_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules of the first halves of 2025 (a) and 2026 (b): new, gone or kept with the change in confidence."""
    baskets = closed_receipt_baskets(spark, tables_dir, ["receipt_id", "opened_at"])
    period = None
    for name, (start, end) in DRIFT_PERIODS.items():
        inside = (F.col("opened_at") >= wall_clock(start)) & (F.col("opened_at") < wall_clock(end))
        period = F.when(inside, name) if period is None else period.when(inside, name)
    baskets = baskets.withColumn("period", period).where(F.col("period").isNotNull())
    itemsets, _ = mine_segments(baskets, "period", 100, 0, 3)
    rules = association_rules(itemsets, 0.25, sizes=(2, 3), segment_cols=["period"]).select(
        "period", "antecedent", "consequent", "confidence")
    a = rules.where(F.col("period") == "a").select("antecedent", "consequent", F.col("confidence").alias("confidence_a"))
    b = rules.where(F.col("period") == "b").select("antecedent", "consequent", F.col("confidence").alias("confidence_b"))
    both = a.join(b, ["antecedent", "consequent"], "full")
    status = (F.when(F.col("confidence_a").isNull(), "new")
              .when(F.col("confidence_b").isNull(), "gone").otherwise("kept"))
    return both.select("antecedent", "consequent", "confidence_a", "confidence_b", status.alias("status"),
                       (F.col("confidence_b") - F.col("confidence_a")).alias("delta"))


def category_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent sets of 1-4 product categories on closed receipts, above N/20."""
    receipts = receipts_with_status(spark, tables_dir).select("receipt_id")
    n = receipts.count()
    lines = qualifying_lines(spark, tables_dir, item=F.col("category"))
    mined = mine_baskets(baskets_for(receipts, lines), n, n // 20, 4)
    return mined.itemsets.df


def member_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket per loyalty member: the distinct products of all their closed receipts.

    Members appear only with a closed receipt. ``collect_set`` combines within
    each task first, so even the house account's group holds at most one entry
    per distinct product.
    """
    receipts = receipts_with_status(spark, tables_dir).where(F.col("member_id").isNotNull()).select(
        "receipt_id", "member_id")
    lines = qualifying_lines(spark, tables_dir)
    joined = receipts.join(lines, "receipt_id", "left")
    return baskets_from_rows(joined, ["member_id"], "item")


def member_history_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products the same member buys over time: itemsets of 1-3 above N/50 members."""
    levels, _ = mine_counted(member_baskets(spark, tables_dir), 50, 3)
    return union_levels(levels).df


def member_item_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules above 25 % over member histories: who buys these products at some time also buys those."""
    levels, n = mine_counted(member_baskets(spark, tables_dir), 50, 3)
    return association_rules(union_levels(levels), 0.25, sizes=(2, 3), n_baskets=n).select(
        "antecedent", "consequent", "support_count", "antecedent_count", "consequent_count", "confidence", "lift")


def is_action(action: str):
    """Matches an event action after trimming spaces and lower-casing, so ``Add `` counts as ``add``."""
    return F.lower(F.trim(F.col("action"))) == action


def session_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket per cart session: products added (by catalog name); sessions without adds are empty."""
    events = read_table(spark, tables_dir, "cart_events").select("session_id", "product_id", "action")
    adds = events.where(is_action("add")).join(product_items(spark, tables_dir), "product_id").select(
        "session_id", "item")
    sessions = events.select("session_id").distinct()
    return baskets_from_rows(sessions.join(adds, "session_id", "left"), ["session_id"], "item")


def session_add_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products added to the same cart session: itemsets of 1-3 above N/100 sessions."""
    levels, _ = mine_counted(session_baskets(spark, tables_dir), 100, 3)
    return union_levels(levels).df


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.

_CLOSED_LINES = """
SELECT r.receipt_id, r.store_id, r.opened_at, r.member_id, replace(p.name, ' ', '') AS item
FROM receipt_lines l JOIN products p ON p.product_id = l.product_id
JOIN receipts r ON r.receipt_id = l.receipt_id
WHERE NOT l.voided AND r.status = 'closed'"""

FREQUENT_ITEMSETS_BY_STORE_SQL = f"""
WITH {segmented_itemset_ctes(
    f"SELECT DISTINCT store_id AS seg, receipt_id AS basket, item FROM ({_CLOSED_LINES})",
    "SELECT store_id AS seg, count(*) AS n, greatest(10, count(*) // 50) AS m FROM receipts "
    "WHERE status = 'closed' GROUP BY store_id", 3)}
SELECT f.seg AS store_id, f.itemset, f.k, f.support_count, p.n AS n_baskets FROM freq f JOIN params p ON p.seg = f.seg"""

FREQUENT_ITEMSETS_BY_MONTH_SQL = f"""
WITH {segmented_itemset_ctes(
    f"SELECT DISTINCT date_trunc('month', opened_at)::DATE AS seg, receipt_id AS basket, item FROM ({_CLOSED_LINES})",
    "SELECT date_trunc('month', opened_at)::DATE AS seg, count(*) AS n, greatest(10, count(*) // 100) AS m "
    "FROM receipts WHERE status = 'closed' GROUP BY 1", 4)}
SELECT f.seg AS month, f.itemset, f.k, f.support_count, p.n AS n_baskets FROM freq f JOIN params p ON p.seg = f.seg"""

RULES_BY_STORE_FORMAT_SQL = f"""
WITH {segmented_itemset_ctes(
    f"SELECT DISTINCT s.format AS seg, c.receipt_id AS basket, c.item FROM ({_CLOSED_LINES}) c "
    "JOIN stores s ON s.store_id = c.store_id",
    "SELECT s.format AS seg, count(*) AS n, greatest(10, count(*) // 100) AS m FROM receipts r "
    "JOIN stores s ON s.store_id = r.store_id WHERE r.status = 'closed' GROUP BY 1", 3)}{segmented_rule_ctes((2, 3))}
SELECT seg AS format, antecedent, consequent, support_count, confidence, lift FROM rules
WHERE 4 * support_count > antecedent_count"""

RULES_BY_CHANNEL_SQL = f"""
WITH {segmented_itemset_ctes(
    "SELECT DISTINCT r.channel AS seg, r.receipt_id AS basket, replace(p.name, ' ', '') AS item "
    "FROM receipt_lines l JOIN products p ON p.product_id = l.product_id "
    "JOIN receipts r ON r.receipt_id = l.receipt_id WHERE NOT l.voided AND r.status = 'closed'",
    "SELECT channel AS seg, count(*) AS n, greatest(10, count(*) // 100) AS m FROM receipts "
    "WHERE status = 'closed' GROUP BY 1", 3)}{segmented_rule_ctes((2, 3))}
SELECT seg AS channel, antecedent, consequent, support_count, confidence, lift FROM rules
WHERE 4 * support_count > antecedent_count"""

_PERIOD = ("CASE WHEN opened_at >= TIMESTAMP '2025-01-01' AND opened_at < TIMESTAMP '2025-07-01' THEN 'a' "
           "WHEN opened_at >= TIMESTAMP '2026-01-01' AND opened_at < TIMESTAMP '2026-07-01' THEN 'b' END")

RULE_DRIFT_BETWEEN_YEARS_SQL = f"""
WITH {segmented_itemset_ctes(
    f"SELECT DISTINCT {_PERIOD} AS seg, receipt_id AS basket, item FROM ({_CLOSED_LINES}) WHERE {_PERIOD} IS NOT NULL",
    f"SELECT {_PERIOD} AS seg, count(*) AS n, count(*) // 100 AS m FROM receipts "
    f"WHERE status = 'closed' AND {_PERIOD} IS NOT NULL GROUP BY 1", 3)}{segmented_rule_ctes((2, 3))},
kept AS (SELECT seg, antecedent, consequent, confidence FROM rules WHERE 4 * support_count > antecedent_count),
a AS (SELECT * FROM kept WHERE seg = 'a'), b AS (SELECT * FROM kept WHERE seg = 'b')
SELECT coalesce(a.antecedent, b.antecedent) AS antecedent, coalesce(a.consequent, b.consequent) AS consequent,
       a.confidence AS confidence_a, b.confidence AS confidence_b,
       CASE WHEN a.confidence IS NULL THEN 'new' WHEN b.confidence IS NULL THEN 'gone' ELSE 'kept' END AS status,
       b.confidence - a.confidence AS delta
FROM a FULL JOIN b ON a.antecedent = b.antecedent AND a.consequent = b.consequent"""

CATEGORY_ITEMSETS_SQL = frequent_itemsets_sql(
    "SELECT DISTINCT l.receipt_id AS basket, p.category AS item FROM receipt_lines l "
    "JOIN products p ON p.product_id = l.product_id JOIN receipts r ON r.receipt_id = l.receipt_id "
    "WHERE NOT l.voided AND r.status = 'closed' AND p.category IS NOT NULL",
    "SELECT count(*) AS n, count(*) // 20 AS m FROM receipts WHERE status = 'closed'", 4)

_MEMBER_ITEMS = f"SELECT DISTINCT member_id AS basket, item FROM ({_CLOSED_LINES}) WHERE member_id IS NOT NULL"
_MEMBER_PARAMS = ("SELECT count(DISTINCT member_id) AS n, count(DISTINCT member_id) // 50 AS m FROM receipts "
                  "WHERE status = 'closed' AND member_id IS NOT NULL")

MEMBER_HISTORY_ITEMSETS_SQL = frequent_itemsets_sql(_MEMBER_ITEMS, _MEMBER_PARAMS, 3)

MEMBER_ITEM_RULES_SQL = rules_sql(
    _MEMBER_ITEMS, _MEMBER_PARAMS, 3,
    "antecedent, consequent, support_count, antecedent_count, consequent_count, confidence, lift",
    "4 * support_count > antecedent_count", sizes=(2, 3))

SESSION_ADD_ITEMSETS_SQL = frequent_itemsets_sql(
    "SELECT DISTINCT e.session_id AS basket, replace(p.name, ' ', '') AS item FROM cart_events e "
    "JOIN products p ON p.product_id = e.product_id WHERE lower(trim(e.action)) = 'add'",
    "SELECT count(DISTINCT session_id) AS n, count(DISTINCT session_id) // 100 AS m FROM cart_events", 3)
