"""Baskets from the retail tables.

A receipt basket holds the catalog names (spaces deleted) of the receipt's
qualifying lines: lines not voided whose product is in the catalog. Lines
with no product, an unknown product or a void are ignored, so a receipt may
have an empty basket; it still counts as a basket.

The catalog join is on ``product_id``. The catalog is a small dimension, and
Spark broadcasts it by its file size; should it ever be too large for that,
adaptive execution splits the skewed sort-merge partitions of the best-selling
product. Grouping lines into baskets shuffles by ``receipt_id``: one group is
one receipt, so no group is larger than the longest receipt.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.functions.items import clean_item
from basketminer.operators.baskets import baskets_from_rows
from basketminer.operators.mining import mine_levels, union_levels
from basketminer.runtime import Sized
from basketminer.sources.tables import read_table

CLOSED = "closed"


def product_items(spark: SparkSession, tables_dir: str, item: F.Column | None = None) -> DataFrame:
    """(product_id, item): the mining item of each catalog product.

    The item is the name with spaces deleted, or the given catalog expression
    (such as the category); products whose item is null are left out.
    """
    item = clean_item("name") if item is None else item
    products = read_table(spark, tables_dir, "products").select("product_id", item.alias("item"))
    return products.where(F.col("item").isNotNull())


def qualifying_lines(spark: SparkSession, tables_dir: str, columns: Sequence[str] = (),
                     dedupe_rows: bool = False, item: F.Column | None = None) -> DataFrame:
    """Receipt lines that baskets are built from, with their ``item``.

    ``dedupe_rows`` first counts rows equal in every column once (re-sent loads).
    """
    lines = read_table(spark, tables_dir, "receipt_lines").where(
        ~F.col("voided") & F.col("product_id").isNotNull())
    if dedupe_rows:
        lines = lines.dropDuplicates()
    items = product_items(spark, tables_dir, item)
    return lines.join(items, "product_id").select("receipt_id", "item", *columns)


def receipts_with_status(spark: SparkSession, tables_dir: str, status: str = CLOSED) -> DataFrame:
    return read_table(spark, tables_dir, "receipts").where(F.col("status") == status)


def baskets_for(receipts: DataFrame, lines: DataFrame, distinct: bool = True) -> DataFrame:
    """One basket per row of ``receipts`` (keeping its columns), empty when no line qualifies.

    Lines are grouped into item sets first, so the aggregate combines repeated
    scans inside each task and the shuffle carries one partial set per receipt
    and task; the join with the receipts then reuses that partitioning.
    """
    grouped = baskets_from_rows(lines.select("receipt_id", "item"), ["receipt_id"], "item", distinct=distinct)
    joined = receipts.join(grouped, "receipt_id", "left")
    empty = F.array().cast("array<string>")
    return joined.select(*receipts.columns, F.coalesce(F.col("items"), empty).alias("items"))


def closed_receipt_baskets(spark: SparkSession, tables_dir: str, columns: Sequence[str] = ("receipt_id",),
                           distinct: bool = True, where: F.Column | None = None) -> DataFrame:
    """Baskets of the closed receipts; ``columns`` are kept from ``receipts``."""
    receipts = receipts_with_status(spark, tables_dir)
    if where is not None:
        receipts = receipts.where(where)
    receipts = receipts.select(*dict.fromkeys(["receipt_id", *columns]))
    return baskets_for(receipts, qualifying_lines(spark, tables_dir, dedupe_rows=not distinct), distinct)


@dataclass(frozen=True)
class Mined:
    """Frequent itemsets of a basket population with its basket count."""

    itemsets: Sized
    levels: dict
    n_baskets: int
    count_above: int


def mine_baskets(baskets: DataFrame, n_baskets: int, count_above: int, max_size: int | None = 4) -> Mined:
    levels = mine_levels(baskets, count_above, max_size)
    return Mined(union_levels(levels), levels, n_baskets, count_above)


def mine_closed_receipts(spark: SparkSession, tables_dir: str, divisor: int = 100, max_size: int | None = 4,
                         where: F.Column | None = None) -> Mined:
    """Frequent itemsets of closed receipts above m = floor(N / divisor)."""
    receipts = receipts_with_status(spark, tables_dir)
    if where is not None:
        receipts = receipts.where(where)
    n = receipts.count()
    baskets = closed_receipt_baskets(spark, tables_dir, where=where)
    return mine_baskets(baskets, n, n // divisor, max_size)


# Reference SQL pieces: (basket, item) rows of closed receipts, distinct per
# basket, and the basket count with the default threshold.
CLOSED_RECEIPT_ITEMS_SQL = """
SELECT DISTINCT l.receipt_id AS basket, replace(p.name, ' ', '') AS item
FROM receipt_lines l
JOIN products p ON p.product_id = l.product_id
JOIN receipts r ON r.receipt_id = l.receipt_id
WHERE NOT l.voided AND r.status = 'closed'"""


def closed_receipt_params_sql(divisor: int) -> str:
    return f"SELECT count(*) AS n, count(*) // {divisor} AS m FROM receipts WHERE status = 'closed'"
