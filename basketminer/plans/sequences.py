"""What loyalty members buy on later receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.operators.rules import filter_min_confidence
from basketminer.operators.sequences import mine_sequences, sequence_rules
from basketminer.plans.retail import qualifying_lines, receipts_with_status


def purchase_sequence_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules above 25 % from what a member bought, in order, to what they buy on a later receipt.

    A sequence of 2 to 4 items is frequent when more than max(10, M / 50) of the
    M members with closed receipts support it. Receipts opened at the same
    instant have no order, so they form no sequence.
    """
    receipts = receipts_with_status(spark, tables_dir).where("member_id IS NOT NULL")
    members = receipts.select("member_id").distinct().count()
    bought = qualifying_lines(spark, tables_dir).join(receipts.select("receipt_id", "member_id", "opened_at"), "receipt_id")
    visits = bought.select(F.col("member_id").alias("customer"), "item", F.col("opened_at").alias("at"))
    rules = sequence_rules(mine_sequences(visits, max(10, members // 50)))
    return filter_min_confidence(rules, 0.25)


def _longer(k: int) -> str:
    """Frequent sequences of k items, from the earliest receipt at which each member can end their first k - 1."""
    return f"""
e{k} AS MATERIALIZED (SELECT e.member_id, list_append(e.s, v.item) AS s, min(v.t) AS t
        FROM e{k - 1} e JOIN v ON v.member_id = e.member_id AND v.t > e.t
        WHERE e.s IN (SELECT s FROM f{k - 1}) GROUP BY 1, 2),
f{k} AS MATERIALIZED (SELECT s, count(*) AS n FROM e{k} GROUP BY s HAVING count(*) > (SELECT m FROM params))"""


# Reference SQL (DuckDB) stating what the job above returns.
PURCHASE_SEQUENCE_RULES_SQL = f"""
WITH r AS (SELECT * FROM receipts WHERE status = 'closed' AND member_id IS NOT NULL),
params AS (SELECT greatest(10, count(DISTINCT member_id) // 50) AS m FROM r),
v AS MATERIALIZED (SELECT DISTINCT r.member_id, replace(p.name, ' ', '') AS item, r.opened_at AS t
      FROM receipt_lines l JOIN products p ON p.product_id = l.product_id JOIN r ON r.receipt_id = l.receipt_id
      WHERE NOT l.voided),
e1 AS MATERIALIZED (SELECT member_id, [item] AS s, min(t) AS t FROM v GROUP BY 1, 2),
f1 AS MATERIALIZED (SELECT s, count(*) AS n FROM e1 GROUP BY s HAVING count(*) > (SELECT m FROM params)),{_longer(2)},{_longer(3)},{_longer(4)},
f AS (SELECT * FROM f1 UNION ALL SELECT * FROM f2 UNION ALL SELECT * FROM f3 UNION ALL SELECT * FROM f4)
SELECT x.s AS antecedent, y.s[-1] AS consequent, y.n AS support_count, x.n AS antecedent_count, y.n / x.n AS confidence
FROM f y JOIN f x ON len(y.s) > 1 AND x.s = y.s[:-2] WHERE 4 * y.n > x.n"""
