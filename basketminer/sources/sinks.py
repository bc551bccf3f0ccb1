"""Writing level files, the rule report and tables.

Levels are written as one text folder per size, lines sorted by printed key,
so a later run or the rule program can read them back. Itemsets holding an
item that the text format cannot carry (tab, CR, LF, comma, bracket) are not
printed; they go to a Parquet side table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketminer.functions.items import is_printable_itemset, level_line, printed_key, rule_line
from basketminer.operators.ranking import with_global_rank
from basketminer.sources.attempts import commit, committed, new_attempt


def printed_levels(itemsets: DataFrame) -> DataFrame:
    """Level lines with their rank inside the level (sorted by key as text).

    Columns: k, rank, line, plus key. Unprintable itemsets are left out.
    """
    printable = itemsets.where(is_printable_itemset("itemset")).select(
        F.col("k").cast("int").alias("k"),
        printed_key("itemset", "k").alias("key"),
        level_line("itemset", "support_count", "k").alias("line"),
    )
    ranked = with_global_rank(printable, ["k", "key"], "_global")
    # Rank within the level = global rank minus the rows of lower levels.
    per_level = ranked.groupBy("k").agg(F.count(F.lit(1)).alias("_n"))
    # One row per level: a handful of rows whatever the data size.
    lower = per_level.select("k", F.coalesce(F.sum("_n").over(
        Window.orderBy("k").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_below"))
    return ranked.join(F.broadcast(lower), "k").select(
        "k", (F.col("_global") - F.col("_below")).cast("int").alias("rank"), "line", "key")


def write_itemset_levels(itemsets: DataFrame, prefix: str, max_size: int = 4,
                         single_file: bool = False, min_size: int = 1) -> DataFrame:
    """Writes level k to the text folder ``<prefix><k>`` for k = min_size..max_size.

    Empty levels are written as empty folders. Unprintable itemsets are saved
    as Parquet under ``<prefix>_unprintable``. Each folder holds one subfolder
    per attempt, and ``<prefix>_commits`` names the complete one, so a stopped
    write can be repeated with the same prefix. Returns the unprintable rows.
    """
    spark = itemsets.sparkSession
    if committed(spark, f"{prefix}_commits"):
        raise FileExistsError(f"{prefix} holds levels already")
    attempt = new_attempt()
    unprintable = itemsets.where(~is_printable_itemset("itemset"))
    unprintable.write.parquet(f"{prefix}_unprintable/attempt={attempt}")
    printable = itemsets.where(is_printable_itemset("itemset"))
    for k in range(min_size, max_size + 1):
        level = printable.where(F.col("k") == k).select(printed_key("itemset", "k").alias("key"),
                                                         level_line("itemset", "support_count", "k").alias("line"))
        if single_file:
            ordered = level.repartition(1).sortWithinPartitions("key")
        else:
            ordered = level.orderBy("key")
        ordered.select("line").write.text(f"{prefix}{k}/attempt={attempt}")
    commit(spark, f"{prefix}_commits", 0, attempt)
    return unprintable


def rule_report(rules: DataFrame) -> DataFrame:
    """The rule report as ranked lines.

    Order: the itemset printed as ``[a, b, c]`` (text order), then the
    antecedent as an array, which for sorted distinct items is the subset
    order a, ab, ac, b, bc, c.
    """
    lines = rules.select(
        F.concat(F.lit("["), F.array_join("itemset", ", "), F.lit("]")).alias("_key"),
        "antecedent",
        rule_line("antecedent", "consequent", "support_count", "antecedent_count").alias("line"),
    )
    ranked = with_global_rank(lines, ["_key", "antecedent"])
    return ranked.select("rank", "line")


def write_rules(rules: DataFrame, path: str) -> DataFrame:
    """Writes the rule report as text in rank order and returns the ranked lines."""
    report = rule_report(rules)
    report.orderBy("rank").select("line").write.mode("errorifexists").text(path)
    return report


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
