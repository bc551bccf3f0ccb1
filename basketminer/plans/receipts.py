"""Mining jobs over closed receipts.

Every job here treats one closed receipt as one basket of distinct catalog
names (spaces deleted); N counts all closed receipts, empty ones included, and
the default threshold is m = floor(N / 100), with "frequent" meaning a count
strictly above m.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.operators.combinations import basket_combinations
from basketminer.operators.counting import itemset_counts
from basketminer.operators.measures import relative_support
from basketminer.operators.mining import candidate_occurrences, mine_levels, next_level, union_levels
from basketminer.operators.recommend import recommend, top_per_key
from basketminer.operators.rules import association_rules, rule_splits, select_levels
from basketminer.operators.summaries import closed_itemsets, maximal_itemsets
from basketminer.plans.retail import (
    baskets_for,
    closed_receipt_baskets,
    mine_closed_receipts,
    CLOSED_RECEIPT_ITEMS_SQL,
    closed_receipt_params_sql,
    qualifying_lines,
    receipts_with_status,
)
from basketminer.plans.sqlgen import frequent_itemsets_sql, itemset_ctes, rule_ctes, rules_sql
from basketminer.runtime import keep, materialize_sized
from basketminer.sources.attempts import write_once
from basketminer.sources.sinks import write_rules
from basketminer.sources.tables import output_location

ITEMSET_COLUMNS = ["itemset", "k", "support_count"]
LEVEL3_RULE_COLUMNS = ["itemset", "antecedent", "consequent", "support_count", "antecedent_count",
                       "consequent_count", "confidence", "lift"]

# The best-selling product of the catalog, as a mining item (spaces deleted).
HOT_ITEM = "stillspringwater1.5l"


def receipt_baskets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes and returns the basket table of closed receipts.

    One row per closed receipt: receipt_id, store_id, opened_at, items (distinct
    catalog names without spaces, sorted) and width. This table is the input of
    every receipt mining job.
    """
    baskets = closed_receipt_baskets(spark, tables_dir, ["receipt_id", "store_id", "opened_at"])
    table = baskets.select("receipt_id", "store_id", "opened_at", "items",
                           F.size("items").cast("int").alias("width"))
    path = output_location(spark, "receipt_baskets", out_dir)
    return write_once(table, path)


def receipt_baskets_with_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets with one entry per scanned line, re-sent duplicate line rows counted once."""
    baskets = closed_receipt_baskets(spark, tables_dir, distinct=False)
    return baskets.select("receipt_id", "items", F.size("items").cast("int").alias("width"),
                          F.size(F.array_distinct("items")).cast("int").alias("distinct_items"))


def frequent_itemsets_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every itemset of 1-4 products held by more than N/100 closed receipts."""
    return mine_closed_receipts(spark, tables_dir).itemsets.df.select(*ITEMSET_COLUMNS)


def frequent_itemsets_unbounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent receipt itemsets of every size, mining until a level is empty."""
    return mine_closed_receipts(spark, tables_dir, max_size=None).itemsets.df.select(*ITEMSET_COLUMNS)


def frequent_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single products on more than one in sixteen closed receipts."""
    return mine_closed_receipts(spark, tables_dir, divisor=16, max_size=1).itemsets.df.select(*ITEMSET_COLUMNS)


def relative_support_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent receipt itemsets with their share of all closed receipts."""
    mined = mine_closed_receipts(spark, tables_dir)
    return relative_support(mined.itemsets.df, mined.n_baskets).select(
        *ITEMSET_COLUMNS, "n_baskets", "support")


def association_rules_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules above 25 % confidence from every frequent itemset of 2-4 products.

    Consequents may hold several items; each rule carries support, confidence and lift.
    """
    mined = mine_closed_receipts(spark, tables_dir)
    rules = association_rules(mined.itemsets, 0.25, sizes=None, n_baskets=mined.n_baskets)
    return rules.select(
        "itemset", "antecedent", "consequent", "support_count", "antecedent_count", "consequent_count",
        (F.col("support_count").cast("double") / F.lit(mined.n_baskets)).alias("support"),
        "confidence", "lift")


def receipt_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level-3 rules above 25 % confidence: given products on a receipt, what else is on it."""
    mined = mine_closed_receipts(spark, tables_dir, max_size=3)
    return association_rules(mined.itemsets, 0.25, sizes=(3,), n_baskets=mined.n_baskets).select(
        *LEVEL3_RULE_COLUMNS)


def write_rule_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prints the level-3 receipt rules as the rule report, written as text in rank order.

    Line format ``[x1, x2]==>[y1][P]`` with P the confidence in percent as a
    32-bit float; lines ordered by itemset as text, then antecedent.
    """
    mined = mine_closed_receipts(spark, tables_dir, max_size=3)
    rules = association_rules(mined.itemsets, 0.25, sizes=(3,))
    path = output_location(spark, "write_rule_text", out_dir)
    return write_rules(rules, path)


def rule_confidence_all_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confidence of every split of every frequent itemset of 2-4 products, with no cut."""
    mined = mine_closed_receipts(spark, tables_dir)
    return association_rules(mined.itemsets, None, sizes=None).select(
        "itemset", "antecedent", "consequent", "support_count", "antecedent_count", "confidence")


def rules_above_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules from levels 2-4 strictly above 50 % confidence."""
    mined = mine_closed_receipts(spark, tables_dir)
    return association_rules(mined.itemsets, 0.5, sizes=None).select(
        "antecedent", "consequent", "support_count", "antecedent_count", "confidence")


def rules_from_selected_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules seeded only by pairs and 4-itemsets, above 25 % confidence."""
    mined = mine_closed_receipts(spark, tables_dir)
    rules = association_rules(mined.itemsets, 0.25, sizes=(2, 4))
    return rules.select("itemset", "antecedent", "consequent", F.size("itemset").cast("int").alias("k"),
                        "support_count", "antecedent_count", "confidence")


def receipt_rule_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every antecedent/consequent split of each frequent itemset of 2-4 products."""
    mined = mine_closed_receipts(spark, tables_dir)
    return rule_splits(select_levels(mined.itemsets.df, None)).select(
        "itemset", "antecedent", "consequent", "support_count")


def rules_with_hot_item(spark: SparkSession, tables_dir: str, item: str = HOT_ITEM) -> DataFrame:
    """Strong rules (levels 2-4, above 25 %) with the given item on either side."""
    mined = mine_closed_receipts(spark, tables_dir)
    rules = association_rules(mined.itemsets, 0.25, sizes=None, n_baskets=mined.n_baskets)
    in_x = F.array_contains("antecedent", item)
    in_y = F.array_contains("consequent", item)
    return rules.where(in_x | in_y).select(
        "antecedent", "consequent", F.when(in_x, "antecedent").otherwise("consequent").alias("side"),
        "confidence", "lift")


def pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of products that shares some closed receipt, with its count; no threshold."""
    baskets = closed_receipt_baskets(spark, tables_dir)
    return itemset_counts(basket_combinations(baskets, 2)).select("itemset", "support_count")


def basket_pair_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 2-item combinations of each closed receipt's basket, one row per receipt and pair."""
    baskets = closed_receipt_baskets(spark, tables_dir)
    return basket_combinations(baskets, 2, keep=["receipt_id"])


def _frequent_pairs(spark: SparkSession, tables_dir: str):
    receipts = receipts_with_status(spark, tables_dir)
    n = receipts.count()
    baskets = keep(closed_receipt_baskets(spark, tables_dir).select("items"))
    levels = mine_levels(baskets, n // 100, max_size=2)
    return baskets, levels, n // 100


def prune_candidate_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triples seen on receipts whose three pairs are all frequent, counted before any threshold."""
    baskets, levels, _ = _frequent_pairs(spark, tables_dir)
    occurrences = candidate_occurrences(baskets, {2: levels[2]}, 3)
    return itemset_counts(occurrences).select("itemset", F.col("support_count").alias("occurrences"))


def next_level_from_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One mining pass: frequent triples from the baskets and the given level of frequent pairs."""
    baskets, levels, m = _frequent_pairs(spark, tables_dir)
    return next_level(baskets, levels[2], 3, m).select(*ITEMSET_COLUMNS)


def basket_width_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts per basket width, with the 2- and 4-item combinations each width implies."""
    baskets = closed_receipt_baskets(spark, tables_dir)
    w = F.col("width").cast("long")
    hist = baskets.groupBy(F.size("items").cast("int").alias("width")).agg(F.count(F.lit(1)).alias("n_baskets"))
    return hist.select(
        "width", "n_baskets",
        (F.col("n_baskets") * (w * (w - 1) / 2).cast("long")).alias("pair_combinations"),
        F.when(w < 4, F.lit(0).cast("long")).otherwise(
            F.col("n_baskets") * (w * (w - 1) * (w - 2) * (w - 3) / 24).cast("long")).alias("quad_combinations"),
    )


SWEEP_DIVISORS = (25, 50, 100, 200)


def support_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent itemsets per level under thresholds N/25, N/50, N/100 and N/200.

    One mining run at the lowest threshold contains every itemset of the
    higher ones with the same count, so the other thresholds are filters on it.
    """
    n = receipts_with_status(spark, tables_dir).count()
    thresholds = [(d, n // d) for d in SWEEP_DIVISORS]
    lowest = min(m for _, m in thresholds)
    mined = mine_closed_receipts(spark, tables_dir, divisor=max(SWEEP_DIVISORS))
    assert mined.count_above == lowest
    grid_rows = [(d, m, k) for d, m in thresholds for k in range(1, 5)]
    grid = spark.createDataFrame(grid_rows, "divisor int, m bigint, k int")
    per_threshold = F.array(*[F.struct(F.lit(d).alias("divisor"), F.lit(m).cast("long").alias("m"))
                              for d, m in thresholds])
    passing = (mined.itemsets.df.select("k", "support_count", F.explode(per_threshold).alias("t"))
               .where(F.col("support_count") > F.col("t.m"))
               .groupBy(F.col("t.divisor").alias("divisor"), "k").agg(F.count(F.lit(1)).alias("n_itemsets")))
    return grid.join(passing, ["divisor", "k"], "left").select(
        "divisor", "m", "k", F.coalesce("n_itemsets", F.lit(0)).cast("long").alias("n_itemsets"))


def maximal_frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent itemsets (up to 4 products) contained in no larger frequent itemset."""
    mined = mine_closed_receipts(spark, tables_dir)
    return maximal_itemsets(mined.itemsets.df).select(*ITEMSET_COLUMNS)


def closed_frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent itemsets (up to 4 products) whose every frequent superset has a lower count."""
    mined = mine_closed_receipts(spark, tables_dir)
    return closed_itemsets(mined.itemsets.df).select(*ITEMSET_COLUMNS)


ITEMSET_BUDGET = 5000


def threshold_for_itemset_budget(spark: SparkSession, tables_dir: str, budget: int = ITEMSET_BUDGET) -> DataFrame:
    """The lowest count threshold m at which mining sizes 1-4 yields at most ``budget`` itemsets.

    With the itemset counts sorted from high to low, F(m) <= budget exactly
    when the (budget + 1)-th count is at most m, so the answer is that count
    (or 0 when fewer itemsets exist). Mining at a trial threshold finds every
    count above it; the trial is lowered until more than ``budget`` itemsets
    are found or it reaches 0, and the answer is then read from the mined
    counts with a top-k (one partial top-k per task, no global sort).
    """
    n = receipts_with_status(spark, tables_dir).count()
    baskets = keep(closed_receipt_baskets(spark, tables_dir).select("items"))
    trial = max(n // 100, 0)
    while True:
        itemsets = mine_closed_levels(baskets, trial)
        if itemsets.rows > budget or trial == 0:
            break
        trial //= 2
    baskets.unpersist()
    if itemsets.rows > budget:
        top = itemsets.df.orderBy(F.col("support_count").desc()).limit(budget + 1)
        answer = top.agg(F.min("support_count")).first()[0]
    else:
        answer = 0
    counted = itemsets.df.where(F.col("support_count") > F.lit(answer)).agg(F.count(F.lit(1)).alias("n"))
    return counted.select(F.lit(answer).cast("long").alias("m"), F.col("n").cast("long").alias("n_itemsets"),
                          F.lit(n).cast("long").alias("n_baskets"))


def mine_closed_levels(baskets: DataFrame, count_above: int):
    return union_levels(mine_levels(baskets, count_above, 4))


def top_rules_per_consequent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each item predicted alone by a strong rule, its three rules of highest lift."""
    mined = mine_closed_receipts(spark, tables_dir)
    rules = association_rules(mined.itemsets, 0.25, sizes=None, n_baskets=mined.n_baskets,
                              single_consequent=True)
    rules = rules.withColumn("consequent_item", F.element_at("consequent", 1))
    order = [F.col("lift").desc(), F.col("confidence").desc(), F.array_join("antecedent", ", ").asc()]
    ranked = top_per_key(rules, ["consequent_item"], order, 3)
    return ranked.select("consequent_item", F.col("rank").cast("int").alias("rank"), "antecedent",
                         "confidence", "lift")


def _single_item_rules(mined):
    rules = association_rules(mined.itemsets, 0.25, sizes=None, single_consequent=True)
    return materialize_sized(rules.select("antecedent", "consequent", "confidence"))


def recommend_for_open_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to three suggestions per open receipt from strong rules mined on closed receipts."""
    mined = mine_closed_receipts(spark, tables_dir)
    rules = _single_item_rules(mined)
    open_receipts = receipts_with_status(spark, tables_dir, "open").select("receipt_id")
    baskets = baskets_for(open_receipts, qualifying_lines(spark, tables_dir)).where(F.size("items") > 0)
    return recommend(baskets, rules, mined.levels, ["receipt_id"], n=3, max_antecedent=3)


def member_next_basket_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products to suggest for each loyalty member's next receipt.

    The member's history is the set of products on all their closed receipts.
    Strong one-item rules mined on closed receipts whose antecedent lies in
    that history suggest their consequent, unless the member already bought
    it; an item's score is the best confidence among its rules, and the three
    best items are kept per member.
    """
    mined = mine_closed_receipts(spark, tables_dir)
    rules = _single_item_rules(mined)
    history = closed_receipt_baskets(spark, tables_dir, ["receipt_id", "member_id"]).where(
        F.col("member_id").isNotNull())
    # collect_set combines within each task first, so even the house account's
    # group holds at most one entry per distinct product.
    members = history.select("member_id", F.explode("items").alias("item")).groupBy("member_id").agg(
        F.array_sort(F.collect_set("item")).alias("items"))
    return recommend(members, rules, mined.levels, ["member_id"], n=3, max_antecedent=3)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each job above returns.

_ITEMS = CLOSED_RECEIPT_ITEMS_SQL
_P100 = closed_receipt_params_sql(100)
_RULE_COLS = ("itemset, antecedent, consequent, support_count, antecedent_count, consequent_count, "
              "confidence, lift")

RECEIPT_BASKETS_SQL = """
WITH li AS (
  SELECT l.receipt_id, replace(p.name, ' ', '') AS item
  FROM receipt_lines l JOIN products p ON p.product_id = l.product_id WHERE NOT l.voided)
SELECT r.receipt_id, r.store_id, r.opened_at,
       coalesce(list_sort(list(DISTINCT li.item) FILTER (WHERE li.item IS NOT NULL)), []::VARCHAR[]) AS items,
       len(coalesce(list(DISTINCT li.item) FILTER (WHERE li.item IS NOT NULL), []::VARCHAR[]))::INTEGER AS width
FROM receipts r LEFT JOIN li ON li.receipt_id = r.receipt_id
WHERE r.status = 'closed'
GROUP BY r.receipt_id, r.store_id, r.opened_at"""

RECEIPT_BASKETS_WITH_REPEATS_SQL = """
WITH li AS (
  SELECT l.receipt_id, replace(p.name, ' ', '') AS item
  FROM (SELECT DISTINCT * FROM receipt_lines) l JOIN products p ON p.product_id = l.product_id
  WHERE NOT l.voided),
b AS (
  SELECT r.receipt_id, coalesce(list_sort(list(li.item) FILTER (WHERE li.item IS NOT NULL)), []::VARCHAR[]) AS items
  FROM receipts r LEFT JOIN li ON li.receipt_id = r.receipt_id
  WHERE r.status = 'closed' GROUP BY r.receipt_id)
SELECT receipt_id, items, len(items)::INTEGER AS width, len(list_distinct(items))::INTEGER AS distinct_items FROM b"""

FREQUENT_ITEMSETS_RECEIPTS_SQL = frequent_itemsets_sql(_ITEMS, _P100, 4)

FREQUENT_ITEMS_SQL = frequent_itemsets_sql(_ITEMS, closed_receipt_params_sql(16), 1)

RELATIVE_SUPPORT_SQL = (f"WITH {itemset_ctes(_ITEMS, _P100, 4)}\n"
                        "SELECT itemset, k, support_count, (SELECT n FROM params) AS n_baskets, "
                        "support_count::DOUBLE / (SELECT n FROM params) AS support FROM freq")

ASSOCIATION_RULES_RECEIPTS_SQL = rules_sql(
    _ITEMS, _P100, 4, "itemset, antecedent, consequent, support_count, antecedent_count, consequent_count, "
    "support, confidence, lift", "4 * support_count > antecedent_count")

RECEIPT_RULES_SQL = rules_sql(_ITEMS, _P100, 3, _RULE_COLS, "4 * support_count > antecedent_count", sizes=(3,))

RULE_CONFIDENCE_ALL_SPLITS_SQL = rules_sql(
    _ITEMS, _P100, 4, "itemset, antecedent, consequent, support_count, antecedent_count, confidence")

RULES_ABOVE_CONFIDENCE_SQL = rules_sql(
    _ITEMS, _P100, 4, "antecedent, consequent, support_count, antecedent_count, confidence",
    "2 * support_count > antecedent_count")

RULES_FROM_SELECTED_LEVELS_SQL = rules_sql(
    _ITEMS, _P100, 4, "itemset, antecedent, consequent, k, support_count, antecedent_count, confidence",
    "4 * support_count > antecedent_count", sizes=(2, 4))

RULE_SPLITS_SQL = rules_sql(_ITEMS, _P100, 4, "itemset, antecedent, consequent, support_count")

RULES_WITH_HOT_ITEM_SQL = rules_sql(
    _ITEMS, _P100, 4,
    f"antecedent, consequent, CASE WHEN list_contains(antecedent, '{HOT_ITEM}') THEN 'antecedent' "
    "ELSE 'consequent' END AS side, confidence, lift",
    f"4 * support_count > antecedent_count AND (list_contains(antecedent, '{HOT_ITEM}') "
    f"OR list_contains(consequent, '{HOT_ITEM}'))")

PAIR_COUNTS_SQL = f"""
WITH bi AS ({_ITEMS})
SELECT [a.item, b.item] AS itemset, count(*) AS support_count
FROM bi a JOIN bi b ON a.basket = b.basket AND a.item < b.item GROUP BY 1"""

BASKET_PAIR_OCCURRENCES_SQL = f"""
WITH bi AS ({_ITEMS})
SELECT a.basket AS receipt_id, [a.item, b.item] AS itemset
FROM bi a JOIN bi b ON a.basket = b.basket AND a.item < b.item"""

_TRIPLES = """
t AS (SELECT [a.item, b.item, c.item] AS itemset, count(*) AS occurrences
      FROM bi a JOIN bi b ON a.basket = b.basket AND a.item < b.item
      JOIN bi c ON c.basket = a.basket AND b.item < c.item GROUP BY 1),
pruned AS (SELECT * FROM t WHERE [itemset[1], itemset[2]] IN (SELECT itemset FROM f2)
           AND [itemset[1], itemset[3]] IN (SELECT itemset FROM f2)
           AND [itemset[2], itemset[3]] IN (SELECT itemset FROM f2))"""

PRUNE_CANDIDATE_TRIPLES_SQL = (f"WITH {itemset_ctes(_ITEMS, _P100, 2)},{_TRIPLES}\n"
                               "SELECT itemset, occurrences FROM pruned")

NEXT_LEVEL_FROM_PAIRS_SQL = (f"WITH {itemset_ctes(_ITEMS, _P100, 2)},{_TRIPLES}\n"
                             "SELECT itemset, 3 AS k, occurrences AS support_count FROM pruned "
                             "WHERE occurrences > (SELECT m FROM params)")

BASKET_WIDTH_HISTOGRAM_SQL = f"""
WITH bi AS ({_ITEMS}),
w AS (SELECT r.receipt_id, count(bi.item)::INTEGER AS width
      FROM receipts r LEFT JOIN bi ON bi.basket = r.receipt_id WHERE r.status = 'closed' GROUP BY r.receipt_id)
SELECT width, count(*) AS n_baskets,
       count(*) * (width::BIGINT * (width - 1) // 2) AS pair_combinations,
       count(*) * (CASE WHEN width < 4 THEN 0
                        ELSE width::BIGINT * (width - 1) * (width - 2) * (width - 3) // 24 END) AS quad_combinations
FROM w GROUP BY width"""

SUPPORT_THRESHOLD_SWEEP_SQL = f"""
WITH {itemset_ctes(_ITEMS, closed_receipt_params_sql(200), 4)},
grid AS (SELECT d.divisor, (SELECT n FROM params) // d.divisor AS m, s.k
         FROM (VALUES (25), (50), (100), (200)) d(divisor), (VALUES (1), (2), (3), (4)) s(k))
SELECT g.divisor, g.m, g.k,
       (SELECT count(*) FROM freq f WHERE f.k = g.k AND f.support_count > g.m) AS n_itemsets
FROM grid g"""

MAXIMAL_FREQUENT_ITEMSETS_SQL = (f"WITH {itemset_ctes(_ITEMS, _P100, 4)}\n"
                                 "SELECT f.itemset, f.k, f.support_count FROM freq f WHERE NOT EXISTS "
                                 "(SELECT 1 FROM freq g WHERE g.k > f.k AND list_has_all(g.itemset, f.itemset))")

CLOSED_FREQUENT_ITEMSETS_SQL = (f"WITH {itemset_ctes(_ITEMS, _P100, 4)}\n"
                                "SELECT f.itemset, f.k, f.support_count FROM freq f WHERE NOT EXISTS "
                                "(SELECT 1 FROM freq g WHERE g.k > f.k AND list_has_all(g.itemset, f.itemset) "
                                "AND g.support_count = f.support_count)")

THRESHOLD_FOR_ITEMSET_BUDGET_SQL = f"""
WITH {itemset_ctes(_ITEMS, "SELECT count(*) AS n, 0 AS m FROM receipts WHERE status = 'closed'", 4).replace(
    "WHERE support_count > (SELECT m FROM params)", "WHERE support_count >= 1")},
cut AS (SELECT support_count FROM freq ORDER BY support_count DESC LIMIT 1 OFFSET {ITEMSET_BUDGET}),
ans AS (SELECT coalesce((SELECT support_count FROM cut), 0) AS m)
SELECT (SELECT m FROM ans)::BIGINT AS m,
       (SELECT count(*) FROM freq WHERE support_count > (SELECT m FROM ans)) AS n_itemsets,
       (SELECT n FROM params) AS n_baskets"""

TOP_RULES_PER_CONSEQUENT_SQL = (
    f"WITH {itemset_ctes(_ITEMS, _P100, 4)}{rule_ctes()},\n"
    "kept AS (SELECT consequent[1] AS consequent_item, antecedent, confidence, lift,\n"
    "  row_number() OVER (PARTITION BY consequent[1] ORDER BY lift DESC, confidence DESC,\n"
    "                     array_to_string(antecedent, ', ') ASC) AS rank\n"
    "  FROM rules WHERE len(consequent) = 1 AND 4 * support_count > antecedent_count)\n"
    "SELECT consequent_item, rank::INTEGER AS rank, antecedent, confidence, lift FROM kept WHERE rank <= 3")

RECOMMEND_FOR_OPEN_RECEIPTS_SQL = (
    f"WITH {itemset_ctes(_ITEMS, _P100, 4)}{rule_ctes()},\n"
    "strong AS (SELECT antecedent, consequent[1] AS item, confidence FROM rules\n"
    "           WHERE len(consequent) = 1 AND 4 * support_count > antecedent_count),\n"
    "open_items AS (SELECT l.receipt_id, list(DISTINCT replace(p.name, ' ', '')) AS items\n"
    "  FROM receipt_lines l JOIN products p ON p.product_id = l.product_id\n"
    "  JOIN receipts r ON r.receipt_id = l.receipt_id\n"
    "  WHERE NOT l.voided AND r.status = 'open' GROUP BY l.receipt_id),\n"
    "cand AS (SELECT o.receipt_id, s.item, max(s.confidence) AS score FROM open_items o JOIN strong s\n"
    "  ON list_has_all(o.items, s.antecedent) AND NOT list_contains(o.items, s.item)\n"
    "  GROUP BY o.receipt_id, s.item),\n"
    "ranked AS (SELECT receipt_id, item, score,\n"
    "  row_number() OVER (PARTITION BY receipt_id ORDER BY score DESC, item ASC) AS rank FROM cand)\n"
    "SELECT receipt_id, rank::INTEGER AS rank, item, score FROM ranked WHERE rank <= 3")

WRITE_RULE_TEXT_SQL = ("WITH " + itemset_ctes(_ITEMS, _P100, 3) + rule_ctes((3,)) + ",\n"
                       "kept AS (SELECT * FROM rules WHERE 4 * support_count > antecedent_count)\n"
                       "SELECT (row_number() OVER (ORDER BY '[' || array_to_string(itemset, ', ') || ']', "
                       "antecedent))::INTEGER AS rank, '[' || array_to_string(antecedent, ', ') || ']==>[' || "
                       "array_to_string(consequent, ', ') || '][' || ((support_count::FLOAT / antecedent_count::FLOAT)"
                       " * 100::FLOAT)::VARCHAR || ']' AS line FROM kept")
