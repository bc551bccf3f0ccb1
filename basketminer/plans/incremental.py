"""Keeping basket tables and counts current as late lines are loaded.

Without a transactional table format, an upsert is written as a new version
of the table: the current version is joined by key with the batch of new
rows, and the result becomes the next version. Versions are committed once
complete and never overwritten, so a stopped run can simply be rerun; readers
take the latest one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from basketminer.functions.items import wall_clock
from basketminer.plans.retail import qualifying_lines, receipts_with_status
from basketminer.sources.attempts import read_version, write_version
from basketminer.sources.sinks import write_table
from basketminer.sources.tables import output_location

UPSERT_CUTOFF = dt.datetime(2026, 1, 1)


def _line_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qualifying_lines(spark, tables_dir, columns=["loaded_at"])


def _receipt_batch(lines: DataFrame) -> DataFrame:
    """Per receipt: the distinct items and the latest load time of a batch of lines."""
    return lines.groupBy("receipt_id").agg(
        F.array_sort(F.collect_set("item")).alias("items"), F.max("loaded_at").alias("last_loaded_at"))


def initial_basket_table(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """The basket table from the lines loaded so far: one row per given receipt."""
    batch = _receipt_batch(lines)
    joined = receipts.select("receipt_id").join(batch, "receipt_id", "left")
    items = F.coalesce(F.col("items"), F.array().cast("array<string>"))
    return joined.select(
        "receipt_id", items.alias("items"), F.size(items).cast("int").alias("width"),
        F.when(F.size(items) > 0, "initial").otherwise("empty").alias("source"), "last_loaded_at")


def merge_basket_batch(table: DataFrame, lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Upserts a batch of late lines into the basket table by ``receipt_id``.

    ``receipts`` holds the closed receipts; those that the table lacks are inserted.

    Touched receipts get the union of items and the later load time; a receipt
    that had no items before becomes ``new``, one that had becomes ``merged``.
    Lines of receipts in neither (not closed) are ignored.
    """
    batch = _receipt_batch(lines).select("receipt_id", F.col("items").alias("_new"),
                                         F.col("last_loaded_at").alias("_new_loaded"))
    opened = initial_basket_table(receipts.join(table, "receipt_id", "left_anti"), lines.limit(0))
    joined = table.unionByName(opened).join(batch, "receipt_id", "left")
    touched = F.col("_new").isNotNull()
    items = F.when(touched, F.array_sort(F.array_union("items", "_new"))).otherwise(F.col("items"))
    source = (F.when(~touched, F.col("source"))
              .when(F.col("source").isin("initial", "merged"), "merged").otherwise("new"))
    last = F.when(touched, F.greatest("last_loaded_at", "_new_loaded")).otherwise(F.col("last_loaded_at"))
    return joined.select("receipt_id", items.alias("items"), F.size(items).cast("int").alias("width"),
                         source.alias("source"), last.alias("last_loaded_at"))


def late_line_basket_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            cutoff: dt.datetime = UPSERT_CUTOFF) -> DataFrame:
    """Builds the basket table as of ``cutoff`` and merges the lines loaded later.

    Version 0 holds the receipts opened, or with lines loaded, before the cutoff;
    version 1 the table after merging the later lines and receipts, which equals
    a full rebuild.
    """
    base = output_location(spark, "late_line_basket_upsert", out_dir)
    receipts = receipts_with_status(spark, tables_dir)
    lines = _line_batches(spark, tables_dir)
    c = wall_clock(cutoff)
    early = lines.where(F.col("loaded_at") < c)
    known = receipts.where(F.col("opened_at") < c).select("receipt_id").unionByName(early.select("receipt_id"))
    so_far = receipts.join(known, "receipt_id", "left_semi")
    write_version(initial_basket_table(so_far, early), base, 0)
    current = read_version(spark, base, 0)[1]
    write_version(merge_basket_batch(current, lines.where(F.col("loaded_at") >= c), receipts), base, 1)
    return read_version(spark, base, 1)[1]


# ---------------------------------------------------------------------------
# Per-item basket counts, maintained one day of loaded lines at a time.

def receipt_item_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(receipt_id, item, day): each pair of a closed receipt and an item with its arrival day.

    A pair arrives on the earliest calendar day that any of its lines was loaded.
    Nearly every line is a pair of its own, which a task holds in memory. So pairs
    are dealt out over all shuffle partitions: adaptive execution would merge those
    into few, by their much smaller compressed size.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = _line_batches(spark, tables_dir).join(
        receipts_with_status(spark, tables_dir).select("receipt_id"), "receipt_id", "left_semi")
    loaded = lines.select("receipt_id", "item", F.to_date("loaded_at").alias("day"))
    return loaded.repartition(parts, "receipt_id", "item").groupBy("receipt_id", "item").agg(F.min("day").alias("day"))


def apply_day_batches(arrivals: DataFrame, counts: DataFrame | None, after: dt.date | None,
                      through: dt.date) -> DataFrame:
    """Applies the day batches after ``after`` through ``through``, in day order, to ``counts``.

    Each pair adds 1 to its item on its arrival day only, so a receipt whose
    lines arrive on different days is counted once. Folding several days in
    one run gives the same table as applying them one at a time in order.
    """
    batch = arrivals.where(F.col("day") <= F.lit(through))
    if after is not None:
        batch = batch.where(F.col("day") > F.lit(after))
    delta = batch.groupBy("item").agg(F.count(F.lit(1)).alias("_n"), F.min("day").alias("_first"),
                                      F.max("day").alias("_last"))
    if counts is None:
        return delta.select("item", F.col("_n").alias("support_count"), F.col("_first").alias("first_day"),
                            F.col("_last").alias("last_day"))
    merged = counts.join(delta, "item", "full")
    return merged.select(
        "item",
        (F.coalesce("support_count", F.lit(0)) + F.coalesce("_n", F.lit(0))).cast("long").alias("support_count"),
        F.coalesce(F.least("first_day", "_first"), F.col("first_day"), F.col("_first")).alias("first_day"),
        F.coalesce(F.greatest("last_day", "_last"), F.col("last_day"), F.col("_last")).alias("last_day"))


def run_item_counts(spark: SparkSession, tables_dir: str, base: str, through: dt.date) -> DataFrame:
    """Brings the count table under ``base`` up to day ``through``, resuming after the last applied day.

    Each run writes its table to a new folder and then names it in
    ``<base>/applied``, so a run that stops before that leaves nothing that a
    reader would take, and can simply be started again.
    """
    done = _last_applied(spark, base)
    counts = spark.read.parquet(f"{base}/{done['folder']}") if done else None
    if done and done["through"] >= through:
        return counts
    last = done["through"] if done else None
    folder = f"counts-{uuid.uuid4().hex}"
    write_table(apply_day_batches(receipt_item_arrivals(spark, tables_dir), counts, last, through), f"{base}/{folder}")
    applied = spark.createDataFrame([(through, folder)], "through date, folder string")
    write_table(applied.coalesce(1), f"{base}/applied", mode="append")
    return spark.read.parquet(f"{base}/{folder}")


def _last_applied(spark: SparkSession, base: str) -> Row | None:
    """The last applied day and the folder of its table, or None before the first run."""
    try:
        applied = spark.read.parquet(f"{base}/applied")
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise
    return applied.orderBy(F.desc("through"), "folder").first()


def incremental_item_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-item basket counts maintained by day batches of loaded lines.

    The job applies the days in order in two runs, the second resuming after
    the day the first stopped at, and returns the final table, which equals a
    one-shot count.
    """
    base = output_location(spark, "incremental_item_counts", out_dir)
    span = receipt_item_arrivals(spark, tables_dir).agg(F.min("day"), F.max("day")).first()
    if span[0] is None:
        return spark.createDataFrame([], "item string, support_count bigint, first_day date, last_day date")
    first, last = span[0], span[1]
    middle = first + (last - first) // 2
    run_item_counts(spark, tables_dir, base, middle)
    return run_item_counts(spark, tables_dir, base, last).select("item", "support_count", "first_day", "last_day")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.

_QUALIFYING = """
SELECT l.receipt_id, replace(p.name, ' ', '') AS item, l.loaded_at
FROM receipt_lines l JOIN products p ON p.product_id = l.product_id WHERE NOT l.voided"""

LATE_LINE_BASKET_UPSERT_SQL = f"""
WITH q AS ({_QUALIFYING}),
per AS (SELECT r.receipt_id, list_sort(list(DISTINCT q.item) FILTER (WHERE q.item IS NOT NULL)) AS items,
               count(q.item) FILTER (WHERE q.loaded_at < TIMESTAMP '2026-01-01') AS before,
               count(q.item) FILTER (WHERE q.loaded_at >= TIMESTAMP '2026-01-01') AS after,
               max(q.loaded_at) AS last_loaded_at
        FROM receipts r LEFT JOIN q ON q.receipt_id = r.receipt_id WHERE r.status = 'closed'
        GROUP BY r.receipt_id)
SELECT receipt_id, coalesce(items, []::VARCHAR[]) AS items, len(coalesce(items, []::VARCHAR[]))::INTEGER AS width,
       CASE WHEN before > 0 AND after > 0 THEN 'merged' WHEN before > 0 THEN 'initial'
            WHEN after > 0 THEN 'new' ELSE 'empty' END AS source,
       last_loaded_at
FROM per"""

INCREMENTAL_ITEM_COUNTS_SQL = f"""
WITH q AS ({_QUALIFYING}),
pairs AS (SELECT q.receipt_id, q.item, min(q.loaded_at::DATE) AS day FROM q
          JOIN receipts r ON r.receipt_id = q.receipt_id WHERE r.status = 'closed' GROUP BY 1, 2)
SELECT item, count(*) AS support_count, min(day) AS first_day, max(day) AS last_day FROM pairs GROUP BY item"""
