"""Mining the shared order and event tables.

Order baskets: one per distinct ``l_orderkey`` of ``lineitem``, holding the
part attributes (type and name, or brand) of its lines, spaces deleted.
Event baskets: one per user and calendar day, holding the event types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.functions.items import clean_item
from basketminer.operators.baskets import baskets_from_rows
from basketminer.operators.mining import mine_counted, union_levels
from basketminer.operators.rules import association_rules
from basketminer.plans.sqlgen import frequent_itemsets_sql, rules_sql
from basketminer.sources.tables import read_table

RULE_COLUMNS = ["itemset", "antecedent", "consequent", "support_count", "antecedent_count",
                "consequent_count", "confidence", "lift"]


def order_part_items(spark: SparkSession, tables_dir: str, attributes: list[str]) -> DataFrame:
    """(l_orderkey, item) rows: the given part attributes of each order line, spaces deleted.

    Lines whose part is unknown keep their order (with a null item), so an
    order of unknown parts still counts as an (empty) basket.
    """
    lines = read_table(spark, tables_dir, "lineitem").select("l_orderkey", "l_partkey")
    parts = read_table(spark, tables_dir, "part").select("p_partkey", *attributes)
    joined = lines.join(parts, lines["l_partkey"] == parts["p_partkey"], "left")
    if len(attributes) == 1:
        item = F.col(attributes[0])
        return joined.select("l_orderkey", clean_item(item).alias("item"))
    exploded = joined.select("l_orderkey", F.explode(F.array(*[F.col(a) for a in attributes])).alias("item"))
    return exploded.select("l_orderkey", clean_item("item").alias("item"))


def order_baskets(spark: SparkSession, tables_dir: str, attributes: list[str], distinct: bool = True) -> DataFrame:
    """One basket per order; ``mixed`` baskets use ``["p_type", "p_name"]``."""
    rows = order_part_items(spark, tables_dir, attributes)
    return baskets_from_rows(rows, ["l_orderkey"], "item", distinct=distinct)


def _mine(baskets: DataFrame, divisor: int, max_size: int = 4):
    levels, n = mine_counted(baskets, divisor, max_size)
    return union_levels(levels), n


def lineitem_mixed_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent sets of 1-4 part types and names per order, above N/100 orders."""
    itemsets, _ = _mine(order_baskets(spark, tables_dir, ["p_type", "p_name"]), 100)
    return itemsets.df


def lineitem_mixed_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level-3 rules above 25 % confidence over order baskets of part types and names.

    "Given the parts in an order, what else is likely to be in it?"
    """
    itemsets, n = _mine(order_baskets(spark, tables_dir, ["p_type", "p_name"]), 100, max_size=3)
    rules = association_rules(itemsets, 0.25, sizes=(3,), n_baskets=n)
    return rules.select(*RULE_COLUMNS)


def brand_itemsets_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent sets of 1-4 part brands per order, each brand once per order, above N/50."""
    itemsets, _ = _mine(order_baskets(spark, tables_dir, ["p_brand"]), 50)
    return itemsets.df


def brand_itemsets_with_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand sets per order counted by position with repeated brands kept, above N/50.

    A brand on three lines of an order is three entries, and each choice of
    positions is one occurrence; subset pruning then decides which sets count.
    """
    itemsets, _ = _mine(order_baskets(spark, tables_dir, ["p_brand"], distinct=False), 50)
    return itemsets.df


def event_day_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket per (user_id, calendar day of ts) of the distinct event types."""
    events = read_table(spark, tables_dir, "events").where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    rows = events.select("user_id", F.to_date("ts").alias("day"), "event_type")
    return baskets_from_rows(rows, ["user_id", "day"], "event_type")


def user_day_event_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent sets of 1-4 event types that one user produces on one day, above N/50."""
    itemsets, _ = _mine(event_day_baskets(spark, tables_dir), 50)
    return itemsets.df


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.

def _order_items(columns: list[str]) -> str:
    parts = " UNION ALL ".join(
        f"SELECT l.l_orderkey AS basket, replace(p.{c}, ' ', '') AS item FROM lineitem l "
        f"JOIN part p ON p.p_partkey = l.l_partkey WHERE p.{c} IS NOT NULL" for c in columns)
    return f"SELECT DISTINCT basket, item FROM ({parts})"


def _order_params(divisor: int) -> str:
    return (f"SELECT count(DISTINCT l_orderkey) AS n, count(DISTINCT l_orderkey) // {divisor} AS m "
            "FROM lineitem")


LINEITEM_MIXED_ITEMSETS_SQL = frequent_itemsets_sql(_order_items(["p_type", "p_name"]), _order_params(100), 4)

LINEITEM_MIXED_RULES_SQL = rules_sql(
    _order_items(["p_type", "p_name"]), _order_params(100), 3,
    "itemset, antecedent, consequent, support_count, antecedent_count, consequent_count, confidence, lift",
    "4 * support_count > antecedent_count", sizes=(3,))

BRAND_ITEMSETS_DISTINCT_SQL = frequent_itemsets_sql(_order_items(["p_brand"]), _order_params(50), 4)

BRAND_ITEMSETS_WITH_REPEATS_SQL = frequent_itemsets_sql(
    "SELECT l.l_orderkey AS basket, replace(p.p_brand, ' ', '') AS item, "
    "row_number() OVER (PARTITION BY l.l_orderkey ORDER BY replace(p.p_brand, ' ', '')) AS pos "
    "FROM lineitem l JOIN part p ON p.p_partkey = l.l_partkey WHERE p.p_brand IS NOT NULL",
    _order_params(50), 4, positional=True)

USER_DAY_EVENT_ITEMSETS_SQL = frequent_itemsets_sql(
    "SELECT DISTINCT {'u': user_id, 'd': ts::DATE} AS basket, event_type AS item FROM events "
    "WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL",
    "SELECT count(*) AS n, count(*) // 50 AS m FROM (SELECT DISTINCT user_id, ts::DATE FROM events "
    "WHERE user_id IS NOT NULL AND ts IS NOT NULL)", 4)
