"""Cleaning and checking loaded data before baskets are built.

Re-sent copies are collapsed with a ``groupBy`` over the columns that define
a copy; Spark combines within each task first, so a row sent many times never
makes a large group. Checks that need a receipt or a product look them up with
equi-joins: the catalog is small and broadcast by its file size, receipts are
joined by ``receipt_id`` with a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.sources.attempts import write_once
from basketminer.sources.tables import output_location, read_table

LINE_COLUMNS = ["receipt_id", "line_no", "product_id", "item_text", "quantity", "unit_price", "voided",
                "scanned_at", "loaded_at"]


def distinct_lines_with_copies(lines: DataFrame) -> DataFrame:
    """One row per distinct line row (nulls equal to nulls) with ``copies``, its number of occurrences."""
    return lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).cast("int").alias("copies"))


def dedupe_receipt_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the receipt lines with re-sent copies collapsed; nothing else is filtered."""
    table = distinct_lines_with_copies(read_table(spark, tables_dir, "receipt_lines"))
    path = output_location(spark, "dedupe_receipt_lines", out_dir)
    return write_once(table, path).select(*LINE_COLUMNS, "copies")


# Issue codes of a quarantined receipt line, in sorted order.
RECEIPT_LINE_ISSUES = ("late_load", "no_price", "no_product", "orphan_receipt", "repeated_row", "return",
                       "scan_after_close", "unknown_product", "voided")


def validate_receipt_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the lines that basket building ignores or that look wrong, with issue codes.

    The source table is only read. Comparisons with a missing receipt or a
    null closing time raise no issue.
    """
    lines = distinct_lines_with_copies(read_table(spark, tables_dir, "receipt_lines"))
    receipts = read_table(spark, tables_dir, "receipts").select(
        "receipt_id", "closed_at", F.lit(True).alias("_has_receipt"))
    products = read_table(spark, tables_dir, "products").select(
        "product_id", F.lit(True).alias("_has_product"))
    joined = lines.join(receipts, "receipt_id", "left").join(products, "product_id", "left")
    closed_at = F.col("closed_at")
    checks = {
        "late_load": F.col("loaded_at") > closed_at + F.expr("INTERVAL 24 HOURS"),
        "no_price": F.col("unit_price").isNull(),
        "no_product": F.col("product_id").isNull(),
        "orphan_receipt": F.col("_has_receipt").isNull(),
        "repeated_row": F.col("copies") > 1,
        "return": F.col("quantity") < 0,
        "scan_after_close": F.col("scanned_at") > closed_at,
        "unknown_product": F.col("product_id").isNotNull() & F.col("_has_product").isNull(),
        "voided": F.col("voided"),
    }
    issues = F.array_compact(F.array(*[
        F.when(F.coalesce(checks[code], F.lit(False)), F.lit(code)) for code in RECEIPT_LINE_ISSUES]))
    flagged = joined.select(
        "receipt_id", "line_no", "product_id", "quantity", "voided", "scanned_at", "loaded_at",
        issues.alias("issues"), "copies").where(F.size("issues") > 0)
    path = output_location(spark, "validate_receipt_lines", out_dir)
    return write_once(flagged, path)


EVENT_COLUMNS = ["event_id", "session_id", "member_id", "product_id", "action", "quantity", "device", "event_ts",
                 "received_ts", "attrs"]


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the copy received first, with ``copies`` and ``redelivered``."""
    others = [c for c in EVENT_COLUMNS if c != "event_id"]
    # The smallest row with received_ts first: the earliest copy, and among
    # copies received at the same instant always the same one.
    ordered = ["received_ts"] + [c for c in others if c != "received_ts"]
    grouped = events.groupBy("event_id").agg(
        F.min(F.struct(*ordered)).alias("_first"),
        F.count(F.lit(1)).cast("int").alias("copies"),
        (F.min("received_ts") != F.max("received_ts")).alias("redelivered"))
    return grouped.select("event_id", *[F.col(f"_first.{c}").alias(c) for c in others], "copies", "redelivered")


def dedupe_cart_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the cart events collapsed to their first arrival, one row per event id."""
    table = first_arrivals(read_table(spark, tables_dir, "cart_events"))
    path = output_location(spark, "dedupe_cart_events", out_dir)
    return write_once(table, path).select(*EVENT_COLUMNS, "copies", "redelivered")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.

DEDUPE_RECEIPT_LINES_SQL = """
SELECT receipt_id, line_no, product_id, item_text, quantity, unit_price, voided, scanned_at, loaded_at,
       count(*)::INTEGER AS copies
FROM receipt_lines GROUP BY ALL"""

VALIDATE_RECEIPT_LINES_SQL = """
WITH d AS (SELECT receipt_id, line_no, product_id, item_text, quantity, unit_price, voided, scanned_at,
                  loaded_at, count(*)::INTEGER AS copies FROM receipt_lines GROUP BY ALL),
j AS (SELECT d.*, r.closed_at, r.receipt_id IS NOT NULL AS has_receipt, p.product_id IS NOT NULL AS has_product
      FROM d LEFT JOIN receipts r ON r.receipt_id = d.receipt_id
      LEFT JOIN products p ON p.product_id = d.product_id),
f AS (SELECT *, list_filter([
        CASE WHEN loaded_at > closed_at + INTERVAL 24 HOURS THEN 'late_load' END,
        CASE WHEN unit_price IS NULL THEN 'no_price' END,
        CASE WHEN product_id IS NULL THEN 'no_product' END,
        CASE WHEN NOT has_receipt THEN 'orphan_receipt' END,
        CASE WHEN copies > 1 THEN 'repeated_row' END,
        CASE WHEN quantity < 0 THEN 'return' END,
        CASE WHEN scanned_at > closed_at THEN 'scan_after_close' END,
        CASE WHEN product_id IS NOT NULL AND NOT has_product THEN 'unknown_product' END,
        CASE WHEN voided THEN 'voided' END], lambda x: x IS NOT NULL) AS issues FROM j)
SELECT receipt_id, line_no, product_id, quantity, voided, scanned_at, loaded_at, issues, copies
FROM f WHERE len(issues) > 0"""

DEDUPE_CART_EVENTS_SQL = """
SELECT event_id, arg_min(session_id, received_ts) AS session_id, arg_min(member_id, received_ts) AS member_id,
       arg_min(product_id, received_ts) AS product_id, arg_min(action, received_ts) AS action,
       arg_min(quantity, received_ts) AS quantity, arg_min(device, received_ts) AS device,
       arg_min(event_ts, received_ts) AS event_ts, min(received_ts) AS received_ts,
       arg_min(attrs, received_ts) AS attrs, count(*)::INTEGER AS copies,
       min(received_ts) <> max(received_ts) AS redelivered
FROM cart_events GROUP BY event_id"""
