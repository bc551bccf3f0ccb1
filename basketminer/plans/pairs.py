"""Product pairs and sets judged by more than how many receipts hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.operators.association import associated_pairs
from basketminer.operators.groups import item_groups
from basketminer.operators.revenue import high_value_itemsets
from basketminer.plans.retail import (
    CLOSED_RECEIPT_ITEMS_SQL,
    closed_receipt_baskets,
    product_items,
    receipts_with_status,
)
from basketminer.sources.tables import read_table

REVENUE_SHARE = 1 / 200


def high_revenue_itemsets(spark: SparkSession, tables_dir: str, share: float = REVENUE_SHARE) -> DataFrame:
    """Product sets of 1 to 4 items that together earn more than one two-hundredth of all revenue.

    Revenue is quantity times price over lines of closed receipts with both above
    0; a line that was loaded twice counts once.
    """
    price = F.col("unit_price")
    lines = read_table(spark, tables_dir, "receipt_lines").where(
        ~F.col("voided") & (F.col("quantity") > 0) & (price > 0) & (price < float("inf"))).dropDuplicates()
    closed = receipts_with_status(spark, tables_dir).select("receipt_id")
    sold = lines.join(product_items(spark, tables_dir), "product_id").join(closed, "receipt_id", "left_semi")
    values = sold.select(F.col("receipt_id").alias("basket"), "item", (F.col("quantity") * price).alias("value"))
    return high_value_itemsets(values, share).select("itemset", "k", "support_count", "revenue", "share")


def pairs_beyond_chance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs bought together more often, or less often, than chance explains, at the 0.1 % level."""
    return associated_pairs(closed_receipt_baskets(spark, tables_dir))


def shopping_missions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of products bought for one purpose, such as a breakfast or a barbecue; a product can be in several."""
    return item_groups(closed_receipt_baskets(spark, tables_dir))


# Reference SQL (DuckDB) stating what the jobs above return.
HIGH_REVENUE_ITEMSETS_SQL = """
WITH l AS (SELECT DISTINCT * FROM receipt_lines),
v AS MATERIALIZED (SELECT l.receipt_id AS b, replace(p.name, ' ', '') AS i, sum(l.quantity * l.unit_price) AS v
      FROM l JOIN products p ON p.product_id = l.product_id JOIN receipts r ON r.receipt_id = l.receipt_id
      WHERE r.status = 'closed' AND NOT l.voided AND l.quantity > 0 AND l.unit_price > 0 AND isfinite(l.unit_price)
      GROUP BY 1, 2),
total AS (SELECT sum(v) AS r FROM v),
sets AS (
  SELECT [i] AS itemset, 1 AS k, v AS revenue FROM v
  UNION ALL SELECT [a.i, b.i], 2, a.v + b.v FROM v a JOIN v b ON a.b = b.b AND a.i < b.i
  UNION ALL SELECT [a.i, b.i, c.i], 3, a.v + b.v + c.v
            FROM v a JOIN v b ON a.b = b.b AND a.i < b.i JOIN v c ON c.b = b.b AND b.i < c.i
  UNION ALL SELECT [a.i, b.i, c.i, d.i], 4, a.v + b.v + c.v + d.v
            FROM v a JOIN v b ON a.b = b.b AND a.i < b.i JOIN v c ON c.b = b.b AND b.i < c.i JOIN v d ON d.b = c.b AND c.i < d.i)
SELECT itemset, k, count(*) AS support_count, sum(revenue) AS revenue, sum(revenue) / (SELECT r FROM total) AS share
FROM sets GROUP BY itemset, k HAVING sum(revenue) > (SELECT r FROM total) / 200"""

PAIRS_BEYOND_CHANCE_SQL = f"""
WITH bi AS MATERIALIZED ({CLOSED_RECEIPT_ITEMS_SQL}),
total AS (SELECT count(*)::DOUBLE AS n FROM receipts WHERE status = 'closed'),
c AS (SELECT item, count(*)::DOUBLE AS n FROM bi GROUP BY item),
met AS (SELECT x.item AS a, y.item AS b, count(*) AS n FROM bi x JOIN bi y ON x.basket = y.basket AND x.item < y.item GROUP BY 1, 2),
t AS (SELECT a.item AS a, b.item AS b, a.n AS na, b.n AS nb, total.n AS n FROM c a JOIN c b ON a.item < b.item, total
      WHERE a.n * b.n >= 5 * total.n AND a.n < total.n AND b.n < total.n),
s AS (SELECT t.*, coalesce(met.n, 0) AS nab FROM t LEFT JOIN met ON met.a = t.a AND met.b = t.b),
x AS (SELECT [a, b] AS itemset, nab AS support_count, na * nb / n AS expected,
             n * (n * nab - na * nb) ** 2 / (na * nb * (n - na) * (n - nb)) AS chi_square FROM s)
SELECT *, CASE WHEN support_count > expected THEN 'together' ELSE 'apart' END AS relation FROM x WHERE chi_square > 10.828"""
