"""Approximate answers with stated error bounds, for exploration at scale.

Sampling is by a hash of the basket key, so a sample is the same on every
run and every executor, and the baskets outside it are dropped before the
lines are joined and grouped. The sampling rate is derived from the error
bound and N: the estimate of a count c from a rate-p sample has a standard
error of at most sqrt(c / p), and the rate is chosen so that the allowed
error is at least five standard errors. Below the size where that needs the
whole input the rate is 1 and the answer is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.operators.counting import item_counts
from basketminer.operators.mining import mine_levels
from basketminer.plans.retail import (
    CLOSED_RECEIPT_ITEMS_SQL,
    baskets_for,
    closed_receipt_baskets,
    qualifying_lines,
    receipts_with_status,
)

_HASH_SPACE = 1 << 31
_Z = 5.0

# Items that the frequent-items sketch tracks: at least, and as many as Spark's function allows.
LEAST_TRACKED = 200_000
MOST_TRACKED = 1_000_000


def sample_filter(key: Column | str, rate: float) -> Column:
    """True for a deterministic ``rate`` share of key values."""
    key = F.col(key) if isinstance(key, str) else key
    bucket = F.pmod(F.xxhash64(key), F.lit(_HASH_SPACE))
    return bucket < F.lit(int(rate * _HASH_SPACE))


def rate_for_absolute_error(worst_count: float, error: float) -> float:
    """Smallest rate whose estimate error stays under ``error`` at ``_Z`` standard errors."""
    if error <= 0:
        return 1.0
    return min(1.0, _Z * _Z * worst_count / (error * error))


def _sampled_baskets(spark: SparkSession, tables_dir: str, rate: float) -> DataFrame:
    receipts = receipts_with_status(spark, tables_dir).select("receipt_id")
    lines = qualifying_lines(spark, tables_dir)
    if rate < 1.0:
        receipts = receipts.where(sample_filter("receipt_id", rate))
        lines = lines.where(sample_filter("receipt_id", rate))
    return baskets_for(receipts, lines)


def approx_item_counts(baskets: DataFrame, divisor: int, tracked: int = LEAST_TRACKED, most_tracked: int = MOST_TRACKED) -> DataFrame:
    """Items held by more than N / ``divisor`` baskets of distinct items, with their estimated counts.

    At most ``divisor`` times the mean basket width of items can be that frequent,
    and so many are asked of a mergeable frequent-items sketch. It estimates
    each count to within about 3.5 / (tracked items) of all basket entries, so the
    number tracked follows the width, too, to keep that below 0.001 N. Should that
    be more than the sketch can hold, the items are counted exactly.
    """
    size = baskets.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("items")).alias("entries")).first()
    n, entries = size["n"], size["entries"] or 0
    if not entries:
        return baskets.sparkSession.createDataFrame([], "item string, est_count bigint")
    frequent = entries * divisor // n + 1
    tracked = max(tracked, 3500 * entries // n, frequent)
    if tracked > most_tracked:
        counts = item_counts(baskets).select(F.element_at("itemset", 1).alias("item"), F.col("support_count").alias("est_count"))
    else:
        top = baskets.select(F.explode("items").alias("item")).agg(F.expr(f"approx_top_k(item, {frequent}, {tracked})").alias("top"))
        counts = top.select(F.explode("top").alias("t")).select("t.item", F.col("t.count").alias("est_count"))
    return counts.where(F.col("est_count") > n // divisor)


def approx_frequent_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products held by more than N/100 closed receipts, by a sketch of bounded memory over all of them."""
    return approx_item_counts(_sampled_baskets(spark, tables_dir, 1.0), 100)


def approx_distinct_members_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct loyalty members buying each product (HyperLogLog, 1 % error)."""
    receipts = receipts_with_status(spark, tables_dir).where(F.col("member_id").isNotNull()).select(
        "receipt_id", "member_id")
    purchases = qualifying_lines(spark, tables_dir).join(receipts, "receipt_id")
    return purchases.groupBy("item").agg(
        F.approx_count_distinct("member_id", rsd=0.01).cast("long").alias("n_members"))


def sampled_frequent_pairs(spark: SparkSession, tables_dir: str, tolerance: float = 0.2) -> DataFrame:
    """Frequent product pairs estimated from a hash sample of closed receipts.

    Pairs above (1 + tolerance) m are reported, pairs below (1 - tolerance) m
    are not, and estimates lie within ``tolerance`` of the true count.
    """
    n = receipts_with_status(spark, tables_dir).count()
    m = n // 100
    smallest = max((1 - tolerance) * m, 1.0)
    rate = rate_for_absolute_error(smallest, tolerance * smallest)
    baskets = _sampled_baskets(spark, tables_dir, rate).select("items")
    # A pair reported by its estimate has a sample count above m * rate, and so
    # do its items; mining the sample at that threshold finds all of them.
    levels = mine_levels(baskets, int(m * rate), max_size=2)
    if 2 not in levels:
        return spark.createDataFrame([], "itemset array<string>, est_count bigint")
    pairs = levels[2].df.select("itemset", F.round(F.col("support_count") / F.lit(rate)).cast("long").alias(
        "est_count"))
    return pairs.where(F.col("est_count") > F.lit(m))


WIDTH_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_basket_width_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of closed-receipt basket width (rank error well under 0.5 %)."""
    baskets = closed_receipt_baskets(spark, tables_dir)
    qs = F.array(*[F.lit(q) for q in WIDTH_QUANTILES])
    row = baskets.select(F.size("items").alias("width")).agg(
        F.percentile_approx("width", qs, 10000).alias("widths"))
    zipped = row.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("widths").alias("width"))).alias("z"))
    return zipped.select(F.col("z.q").cast("double").alias("q"), F.col("z.width").cast("int").alias("width"))


# ---------------------------------------------------------------------------
# Exact reference SQL (DuckDB): the true counts the estimates are checked against.

TRUE_ITEM_COUNTS_SQL = f"""
WITH bi AS ({CLOSED_RECEIPT_ITEMS_SQL})
SELECT item, count(*) AS c FROM bi GROUP BY item"""

TRUE_DISTINCT_MEMBERS_SQL = """
SELECT replace(p.name, ' ', '') AS item, count(DISTINCT r.member_id) AS n
FROM receipt_lines l JOIN products p ON p.product_id = l.product_id
JOIN receipts r ON r.receipt_id = l.receipt_id
WHERE NOT l.voided AND r.status = 'closed' AND r.member_id IS NOT NULL GROUP BY 1"""

TRUE_PAIR_COUNTS_SQL = f"""
WITH bi AS ({CLOSED_RECEIPT_ITEMS_SQL})
SELECT [a.item, b.item] AS itemset, count(*) AS c
FROM bi a JOIN bi b ON a.basket = b.basket AND a.item < b.item GROUP BY 1"""

TRUE_WIDTHS_SQL = f"""
WITH bi AS ({CLOSED_RECEIPT_ITEMS_SQL})
SELECT count(bi.item) AS width FROM receipts r LEFT JOIN bi ON bi.basket = r.receipt_id
WHERE r.status = 'closed' GROUP BY r.receipt_id"""

