"""Measuring how well mined rules predict, on receipts they were not mined from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.functions.items import wall_clock
from basketminer.operators.recommend import matching_rules
from basketminer.operators.rules import association_rules
from basketminer.plans.retail import CLOSED_RECEIPT_ITEMS_SQL, closed_receipt_baskets, mine_closed_receipts
from basketminer.plans.sqlgen import itemset_ctes, rule_ctes
from basketminer.runtime import keep, materialize_sized

HOLDOUT_SPLIT = dt.datetime(2026, 1, 1)


def rule_holdout_evaluation(spark: SparkSession, tables_dir: str, split: dt.datetime = HOLDOUT_SPLIT) -> DataFrame:
    """Leave-one-out hit rate of one-item rules learned before ``split`` on receipts after it.

    Rules (one-item consequent, confidence above 25 %) are mined on closed
    receipts opened before the split. Every later closed receipt B with at
    least two items and every item h of B is one query: the prediction is the
    consequent of the most confident rule whose antecedent lies in B minus h
    and whose consequent does not (ties to the item that sorts first). One
    row: n_queries, n_answered, n_hits, hit_rate.
    """
    train = F.col("opened_at") < wall_clock(split)
    mined = mine_closed_receipts(spark, tables_dir, where=train)
    rules = materialize_sized(association_rules(mined.itemsets, 0.25, sizes=None, single_consequent=True).select(
        "antecedent", F.element_at("consequent", 1).alias("y"), "confidence"))
    test = keep(closed_receipt_baskets(spark, tables_dir, ["receipt_id", "opened_at"], where=~train)
                .where(F.size("items") >= 2).select("receipt_id", "items"))
    matched = matching_rules(test, rules, mined.levels, ["receipt_id", "items"], max_antecedent=3)
    # A rule serves query (B, h) when h is not in its antecedent and its
    # consequent is not in B minus h.
    served = matched.select("receipt_id", "items", "y", "confidence",
                            F.explode(F.array_except("items", "antecedent")).alias("h"))
    served = served.where(~F.array_contains("items", F.col("y")) | (F.col("y") == F.col("h")))
    best = served.groupBy("receipt_id", "h").agg(
        F.min(F.struct((-F.col("confidence")).alias("c"), F.col("y").alias("y"))).getField("y").alias("prediction"))
    queries = test.select("receipt_id", F.explode("items").alias("h"))
    scored = queries.join(best, ["receipt_id", "h"], "left")
    totals = scored.agg(
        F.count(F.lit(1)).alias("n_queries"),
        F.count("prediction").alias("n_answered"),
        F.count(F.when(F.col("prediction") == F.col("h"), True)).alias("n_hits"))
    return totals.select(
        F.col("n_queries").cast("long"), F.col("n_answered").cast("long"), F.col("n_hits").cast("long"),
        F.when(F.col("n_queries") > 0, F.col("n_hits") / F.col("n_queries")).alias("hit_rate"))


# Reference SQL (DuckDB) stating what the job above returns.
_TRAIN_ITEMS = (f"SELECT bi.* FROM ({CLOSED_RECEIPT_ITEMS_SQL}) bi JOIN receipts r ON r.receipt_id = bi.basket "
                "WHERE r.opened_at < TIMESTAMP '2026-01-01'")
_TRAIN_PARAMS = ("SELECT count(*) AS n, count(*) // 100 AS m FROM receipts "
                 "WHERE status = 'closed' AND opened_at < TIMESTAMP '2026-01-01'")

RULE_HOLDOUT_EVALUATION_SQL = f"""
WITH {itemset_ctes(_TRAIN_ITEMS, _TRAIN_PARAMS, 4)}{rule_ctes()},
strong AS (SELECT antecedent, consequent[1] AS y, confidence FROM rules
           WHERE len(consequent) = 1 AND 4 * support_count > antecedent_count),
test AS (SELECT bi.basket AS receipt_id, list(bi.item) AS items FROM ({CLOSED_RECEIPT_ITEMS_SQL}) bi
         JOIN receipts r ON r.receipt_id = bi.basket WHERE r.opened_at >= TIMESTAMP '2026-01-01'
         GROUP BY bi.basket HAVING count(*) >= 2),
q AS (SELECT receipt_id, items, unnest(items) AS h FROM test),
cand AS (SELECT q.receipt_id, q.h, s.y, s.confidence FROM q JOIN strong s
         ON list_has_all(q.items, s.antecedent) AND NOT list_contains(s.antecedent, q.h)
         AND (NOT list_contains(q.items, s.y) OR s.y = q.h)),
best AS (SELECT receipt_id, h, y FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id, h
         ORDER BY confidence DESC, y ASC) AS rn FROM cand) WHERE rn = 1),
scored AS (SELECT q.receipt_id, q.h, b.y FROM q LEFT JOIN best b ON b.receipt_id = q.receipt_id AND b.h = q.h)
SELECT count(*) AS n_queries, count(y) AS n_answered, count(*) FILTER (WHERE y = h) AS n_hits,
       (count(*) FILTER (WHERE y = h))::DOUBLE / count(*) AS hit_rate
FROM scored"""
