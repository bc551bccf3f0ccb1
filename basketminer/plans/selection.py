"""Short lists of receipt rules and itemsets: by lift, without repetition, and for rare products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.operators import selection
from basketminer.operators.measures import relative_support
from basketminer.operators.rules import association_rules
from basketminer.plans.retail import (
    CLOSED_RECEIPT_ITEMS_SQL,
    closed_receipt_params_sql,
    mine_closed_receipts,
    qualifying_lines,
    receipts_with_status,
)
from basketminer.plans.sqlgen import itemset_ctes, rule_ctes


def rule_lift_above(spark: SparkSession, tables_dir: str, lift_above: int = 1) -> DataFrame:
    """Rules of 2 to 4 products on more than N/100 closed receipts whose lift is above the limit, at any confidence."""
    mined = mine_closed_receipts(spark, tables_dir)
    rules = association_rules(mined.itemsets, None, sizes=None, n_baskets=mined.n_baskets)
    # Compared on whole numbers, so that a tie is out.
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    lifted = exact("support_count") * F.lit(mined.n_baskets) > exact("antecedent_count") * exact("consequent_count") * F.lit(lift_above)
    return relative_support(rules.where(lifted), mined.n_baskets).select(
        "antecedent", "consequent", "support_count", "support", "confidence", "lift")


def representative_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strong receipt rules (N/200 receipts, 25 %) from which all others follow, over itemsets of every size."""
    mined = mine_closed_receipts(spark, tables_dir, divisor=200, max_size=None)
    return selection.representative_rules(mined.itemsets, 0.25)


def rare_product_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of 2 to 4 products that more than half of the receipts with their least-bought product hold."""
    closed = receipts_with_status(spark, tables_dir).select("receipt_id")
    lines = qualifying_lines(spark, tables_dir).join(closed, "receipt_id", "left_semi")
    return selection.itemsets_of_rare_items(lines.select(F.col("receipt_id").alias("basket"), "item"))


# Reference SQL (DuckDB) stating what the jobs above return.
RULE_LIFT_ABOVE_SQL = f"""
WITH {itemset_ctes(CLOSED_RECEIPT_ITEMS_SQL, closed_receipt_params_sql(100), 4)}{rule_ctes()}
SELECT antecedent, consequent, support_count, support_count / (SELECT n FROM params) AS support, confidence, lift FROM rules
WHERE support_count::HUGEINT * (SELECT n FROM params) > antecedent_count::HUGEINT * consequent_count"""

REPRESENTATIVE_RULES_SQL = f"""
WITH {itemset_ctes(CLOSED_RECEIPT_ITEMS_SQL, closed_receipt_params_sql(200), 7)}{rule_ctes()},
strong AS MATERIALIZED (SELECT * FROM rules WHERE 4 * support_count > antecedent_count)
SELECT b.antecedent, b.consequent, b.support_count, b.confidence FROM strong b WHERE NOT EXISTS (
  SELECT 1 FROM strong a WHERE (a.antecedent <> b.antecedent OR a.itemset <> b.itemset)
    AND list_has_all(b.antecedent, a.antecedent) AND list_has_all(a.itemset, b.itemset))"""

RARE_PRODUCT_ITEMSETS_SQL = f"""
WITH v AS MATERIALIZED (SELECT basket AS b, item AS i, count(*) OVER (PARTITION BY item) AS n FROM ({CLOSED_RECEIPT_ITEMS_SQL})),
sets AS (
  SELECT [a.i, b.i] AS itemset, 2 AS k, least(a.n, b.n) AS r FROM v a JOIN v b ON a.b = b.b AND a.i < b.i
  UNION ALL SELECT [a.i, b.i, c.i], 3, least(a.n, b.n, c.n)
            FROM v a JOIN v b ON a.b = b.b AND a.i < b.i JOIN v c ON c.b = b.b AND b.i < c.i
  UNION ALL SELECT [a.i, b.i, c.i, d.i], 4, least(a.n, b.n, c.n, d.n)
            FROM v a JOIN v b ON a.b = b.b AND a.i < b.i JOIN v c ON c.b = b.b AND b.i < c.i JOIN v d ON d.b = c.b AND c.i < d.i)
SELECT itemset, k, count(*) AS support_count, r AS rarest_count, count(*) / r AS share
FROM sets GROUP BY itemset, k, r HAVING count(*) > 5 AND 2 * count(*) > r"""
