"""Basket lines and saved level files as text.

Basket lines hold ``item,item,...`` with no header and no quoting. A level
file holds one itemset per line: ``item<TAB>count`` at level 1 and
``[a, b]<TAB>count`` above it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.functions.items import drop_trailing_cr, split_tokens
from basketminer.sources.attempts import committed


def lines_to_baskets(df: DataFrame, line_col: str = "line", items_col: str = "items") -> DataFrame:
    """Raw tokens of each basket line, as the counting job tokenizes them.

    One trailing CR is dropped, the line is split on commas and zero-length
    tokens are removed; every other token is kept unchanged.
    """
    return df.withColumn(items_col, split_tokens(drop_trailing_cr(F.col(line_col))))


def read_baskets(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scans basket text files into ``items array<string>`` rows, one per line."""
    lines = spark.read.text(path)
    return lines_to_baskets(lines, "value").select("items")


def parse_level_lines(lines: DataFrame, k: int) -> DataFrame:
    """Parses level-k lines (column ``value``) into itemset rows; blank lines are skipped.

    A count that is not a decimal integer fails the job.
    """
    body = lines.where(F.col("value") != "")
    key = F.substring_index(F.col("value"), "\t", 1)
    count_text = F.substring_index(F.col("value"), "\t", -1)
    has_tab = F.instr(F.col("value"), "\t") > 0
    bad = F.raise_error(F.concat(F.lit(f"level {k}: bad line: "), F.col("value")))
    count = F.when(has_tab & count_text.rlike(r"^[0-9]{1,18}$"), count_text.cast("long")).otherwise(bad)
    if k == 1:
        itemset = F.array(key)
    else:
        inner = F.expr("substring(_key, 2, char_length(_key) - 2)")
        itemset = F.when(key.startswith("[") & key.endswith("]"), F.split(inner, ", ", -1)).otherwise(bad)
    return body.withColumn("_key", key).select(
        itemset.alias("itemset"), F.lit(k).alias("k"), count.alias("support_count"))


def _level_folder(spark: SparkSession, prefix: str, name: str) -> str:
    """The folder of a level, or within it the committed attempt."""
    attempt = committed(spark, f"{prefix}_commits").get(0)
    if attempt:
        return f"{prefix}{name}/attempt={attempt}"
    if "attempt" in spark.read.text(f"{prefix}{name}").columns:
        raise FileNotFoundError(f"the levels of {prefix} were not written to the end")
    return f"{prefix}{name}"


def read_unprintable(spark: SparkSession, prefix: str) -> DataFrame:
    """The itemsets (itemset, k, support_count) that were set aside as text can't carry them."""
    return spark.read.parquet(_level_folder(spark, prefix, "_unprintable")).select("itemset", "k", "support_count")


def read_itemset_levels(spark: SparkSession, prefix: str, levels: Iterable[int] = (1, 2, 3, 4)) -> DataFrame:
    """Loads the level folders ``<prefix>1``, ``<prefix>2``, ... into one itemset table.

    Every file in each folder is read; of levels written by this library, those
    of the complete attempt. A missing folder fails at once, and so do levels
    whose writing stopped.
    """
    frames = [parse_level_lines(spark.read.text(_level_folder(spark, prefix, str(k))), k) for k in levels]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
