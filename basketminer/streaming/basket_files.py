"""Counting items and pairs of basket files as they land.

Export files are read as a text stream; the query's checkpoint records which
files were processed, so each file is counted once even across restarts. Every
line adds one to the basket count (an empty itemset row), to each of its
items and to each pair of its items; the first two levels are then a filter
of these running counts against m = floor(N / divisor) at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.functions.items import drop_trailing_cr, split_tokens, strip_token_spaces
from basketminer.runtime import keep
from basketminer.sources.attempts import read_version
from basketminer.streaming.sinks import count_merger, itemset_increments, run_until_caught_up

# Export files are small and many. They are taken together up to this size, as every micro-batch updates the whole count table.
BYTES_PER_TRIGGER = 1 << 30


def read_basket_file_stream(spark: SparkSession, landing_glob: str, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """Landing text files as a stream of lines (split on LF only, so a trailing CR stays on the line)."""
    return (spark.readStream.option("lineSep", "\n").option("maxBytesPerTrigger", bytes_per_trigger)
            .text(landing_glob).withColumnRenamed("value", "line"))


def line_itemsets_stream(lines: DataFrame) -> DataFrame:
    """(itemset, k): the empty itemset, the items and the item pairs of every line."""
    items = F.array_distinct(strip_token_spaces(split_tokens(drop_trailing_cr(F.col("line")))))
    return itemset_increments(lines.select(F.lit(True).alias("first"), F.slice(items, 1, 0).alias("old"), items.alias("new")))


def stream_basket_file_itemsets(spark: SparkSession, landing_glob: str, out_dir: str, divisor: int = 100,
                                trigger: dict | None = None, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """Items and pairs held by more than N/``divisor`` lines of all files landed so far."""
    table = f"{out_dir}/file_itemset_counts"
    writer = (line_itemsets_stream(read_basket_file_stream(spark, landing_glob, bytes_per_trigger))
              .writeStream.outputMode("append").foreachBatch(count_merger(table, ["itemset", "k"], "support_count"))
              .option("checkpointLocation", f"{out_dir}/_checkpoint_file_itemsets"))
    run_until_caught_up(writer, trigger)
    merged = read_version(spark, table)
    counts = keep(merged[1] if merged else spark.createDataFrame([], "itemset array<string>, k int, support_count bigint"))
    total = counts.where(F.col("k") == 0).select("support_count").first()
    n = int(total[0]) if total else 0
    return counts.where((F.col("k") > 0) & (F.col("support_count") > F.lit(n // divisor))).select(
        "itemset", F.col("k").cast("int").alias("k"), F.col("support_count").cast("long").alias("support_count"))
