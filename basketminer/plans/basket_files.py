"""Jobs over exported basket files (the ``basket_lines`` table).

Each row of ``basket_lines`` is one line of an export file and one basket,
repeated and empty rows included. Tokenizing follows the counting job: one
trailing CR (a line-ending remnant) is dropped, the line is split on commas,
zero-length tokens are dropped, and then every U+0020 is deleted from each
token, so a token of spaces becomes the empty-string item. Case, accents,
quotes, brackets and tabs stay as they are; no Unicode normalization is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.functions.items import (
    clean_item,
    drop_trailing_cr,
    split_tokens,
    strip_token_spaces,
)
from basketminer.operators.baskets import canonicalize_baskets
from basketminer.operators.mining import mine_levels, union_levels
from basketminer.operators.rules import association_rules
from basketminer.plans.sqlgen import frequent_itemsets_sql, itemset_ctes, rule_ctes, rules_sql
from basketminer.runtime import keep
from basketminer.sources.attempts import read_version, write_once, write_version
from basketminer.sources.sinks import printed_levels, rule_report, write_itemset_levels
from basketminer.sources.tables import output_location, read_table
from basketminer.sources.text import lines_to_baskets, read_baskets, read_itemset_levels, read_unprintable

RULE_REPORT_COLUMNS = ["itemset", "antecedent", "consequent", "support_count", "antecedent_count", "confidence"]


def basket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "basket_lines")


def raw_baskets(lines: DataFrame) -> DataFrame:
    """Adds ``items``: the raw tokens of ``line``, before any cleaning."""
    return lines_to_baskets(lines, "line", "items")


def clean_baskets(lines: DataFrame, distinct: bool = True) -> DataFrame:
    """Adds ``items``: tokens with spaces deleted, sorted; distinct unless ``distinct`` is false."""
    return canonicalize_baskets(raw_baskets(lines), distinct)


def parse_basket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket lines as arrays of raw tokens, exactly as the counting job splits them."""
    return raw_baskets(basket_lines(spark, tables_dir)).select("source_file", "line_no", "items")


def canonical_text_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical baskets: spaces deleted, each item once, sorted; one row per line."""
    baskets = clean_baskets(basket_lines(spark, tables_dir))
    return baskets.select("source_file", "line_no", "items", F.size("items").cast("int").alias("width"))


def basket_file_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item of the basket lines, counted as baskets holding it and as occurrences."""
    baskets = clean_baskets(basket_lines(spark, tables_dir), distinct=False)
    # Items are sorted, so an item that differs from the one before it is its basket's first.
    marked = F.transform("items", lambda item, at: F.struct(
        item.alias("item"), (~item.eqNullSafe(F.get("items", at - 1))).alias("first")))
    return baskets.select(F.inline(marked)).groupBy("item").agg(
        F.count_if("first").alias("baskets"), F.count(F.lit(1)).alias("occurrences"))


def _mine_lines(spark: SparkSession, tables_dir: str, max_size: int, distinct: bool = True):
    lines = basket_lines(spark, tables_dir)
    n = lines.count()
    levels = mine_levels(clean_baskets(lines, distinct), n // 100, max_size)
    return levels, n


def mine_basket_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The counting job: itemsets of 1-4 items in more than N/100 lines, written as level folders.

    Level k goes to ``<out>/level<k>`` as text sorted by printed key (empty
    levels as empty folders); itemsets that the text cannot carry go to
    ``<out>/level_unprintable``. Returns every frequent itemset.
    """
    levels, _ = _mine_lines(spark, tables_dir, 4)
    itemsets = union_levels(levels).df
    prefix = output_location(spark, "mine_basket_files", out_dir) + "/level"
    write_itemset_levels(itemsets, prefix, max_size=4)
    return itemsets


def mine_text_files(spark: SparkSession, path: str | list[str], prefix: str, count_above: int | None = None,
                    max_size: int = 4) -> DataFrame:
    """The counting job on text files, one basket per line, with a chosen threshold.

    Itemsets in more than ``count_above`` lines (by default N/100) are written to
    the level folders ``<prefix>1``, ``<prefix>2``, ... and returned.
    """
    baskets = keep(canonicalize_baskets(read_baskets(spark, path)))
    if count_above is None:
        count_above = baskets.count() // 100
    itemsets = union_levels(mine_levels(baskets, count_above, max_size)).df
    write_itemset_levels(itemsets, prefix, max_size)
    baskets.unpersist()
    return itemsets


def write_level_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prints the frequent itemsets of the basket lines as level text; returns (k, rank, line)."""
    levels, _ = _mine_lines(spark, tables_dir, 4)
    itemsets = union_levels(levels).df
    prefix = output_location(spark, "write_level_text", out_dir) + "/level"
    write_itemset_levels(itemsets, prefix, max_size=4)
    return printed_levels(itemsets).select("k", "rank", "line")


def basket_file_rule_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Basket lines to the printed level-3 rule report in one run; returns (rank, line)."""
    levels, _ = _mine_lines(spark, tables_dir, 3)
    rules = association_rules(union_levels(levels), 0.25, sizes=(3,))
    report = rule_report(rules)
    path = output_location(spark, "basket_file_rule_report", out_dir)
    report.orderBy("rank").select("line").write.text(path)
    return report


def basket_file_rule_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level-3 rules above 25 % with lift computed from the real line count N."""
    levels, n = _mine_lines(spark, tables_dir, 3)
    rules = association_rules(union_levels(levels), 0.25, sizes=(3,), n_baskets=n)
    return rules.select("antecedent", "consequent", "support_count", "antecedent_count", "consequent_count",
                        "confidence", "lift")


def frequent_itemsets_with_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional counting with repeated items kept, and the subset pruning that goes with it."""
    levels, _ = _mine_lines(spark, tables_dir, 4, distinct=False)
    return union_levels(levels).df


def rules_with_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level-3 rules over positional itemsets, one row per position subset (a multiset)."""
    levels, _ = _mine_lines(spark, tables_dir, 3, distinct=False)
    return association_rules(union_levels(levels), 0.25, sizes=(3,)).select(*RULE_REPORT_COLUMNS)


def rules_from_levels(spark: SparkSession, prefix: str, report_path: str | None = None,
                      min_confidence: float = 0.25) -> DataFrame:
    """The rule program: rules above ``min_confidence`` from saved level folders 1-3.

    A missing folder, a bad count or a missing subset count fails the job. The
    report is written to ``report_path`` when given.
    """
    itemsets = read_itemset_levels(spark, prefix, (1, 2, 3))
    rules = association_rules(itemsets, min_confidence, sizes=(3,), must_exist=True).select(*RULE_REPORT_COLUMNS)
    if report_path:
        rule_report(rules).orderBy("rank").select("line").write.text(report_path)
    return rules


def resume_mining(spark: SparkSession, tables_dir: str, prefix: str, out_prefix: str,
                  saved: tuple[int, ...] = (1, 2), max_size: int = 4) -> DataFrame:
    """Continues a stopped run from its saved level folders.

    The saved levels are read back (and not recomputed or rewritten), with the
    itemsets that their text could not carry; the baskets are rescanned, and the
    missing levels up to ``max_size`` are mined and written to ``<out_prefix><k>``,
    their unprintable itemsets to ``<out_prefix>_unprintable``. Returns all levels.
    """
    lines = basket_lines(spark, tables_dir)
    n = lines.count()
    aside = read_unprintable(spark, prefix)
    start = {k: read_itemset_levels(spark, prefix, (k,)).unionByName(aside.where(F.col("k") == k)) for k in saved}
    levels = mine_levels(clean_baskets(lines), n // 100, max_size, start=start)
    itemsets = union_levels(levels).df
    first = max(saved) + 1
    write_itemset_levels(itemsets.where(F.col("k") >= first), out_prefix, max_size, min_size=first)
    return itemsets


def ingest_basket_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the canonical basket table keyed by (source_file, line_no); reruns upsert, never add.

    Each run writes a new version of the table under ``out_dir`` holding the
    previous version's other keys plus this run's rows; a run stopped part way
    leaves no complete version, so rerunning gives the same final table.
    """
    lines = basket_lines(spark, tables_dir).dropDuplicates(["source_file", "line_no"])
    items = F.array_sort(F.array_distinct(F.array_remove(
        strip_token_spaces(split_tokens(drop_trailing_cr(F.col("line")))), "")))
    table = lines.select("source_file", "line_no", items.alias("items")).select(
        "source_file", "line_no", "items", F.size("items").cast("int").alias("width"),
        (F.size("items") == 0).alias("is_empty"))
    base = output_location(spark, "ingest_basket_lines", out_dir)
    return upsert_version(table, base, ["source_file", "line_no"]).select(
        "source_file", "line_no", "items", "width", "is_empty")


def upsert_version(df: DataFrame, base: str, keys: list[str]) -> DataFrame:
    """Upserts ``df`` by ``keys`` into the versioned table under ``base`` and returns the new version.

    The new version holds the previous version's rows whose keys ``df`` does
    not have, plus all of ``df``. A run stopped part way commits nothing, so
    rerunning gives the same table and never duplicates a key.
    """
    spark = df.sparkSession
    previous = read_version(spark, base)
    merged = df if previous is None else previous[1].join(df.select(*keys), keys, "left_anti").unionByName(df)
    version = 0 if previous is None else previous[0] + 1
    write_version(merged, base, version)
    return read_version(spark, base, version)[1]


# Issue codes of a quarantined basket line, in sorted order.
LINE_ISSUES = ("blank_token", "crlf", "empty_line", "empty_token", "quote", "repeated_item", "repeated_row",
               "unprintable")


def validate_basket_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flags basket lines with problems and writes them to a quarantine table.

    The source table is only read. One row per (source_file, line_no) with at
    least one issue; ``issues`` holds the sorted codes.
    """
    grouped = basket_lines(spark, tables_dir).groupBy("source_file", "line_no").agg(
        F.first("line").alias("line"), F.count(F.lit(1)).alias("copies"))
    body = drop_trailing_cr(F.col("line"))
    pieces = F.split(body, ",", -1)
    tokens = split_tokens(body)
    cleaned = F.array_remove(strip_token_spaces(tokens), "")
    checks = {
        "blank_token": F.exists(tokens, lambda t: F.replace(t, F.lit(" "), F.lit("")) == ""),
        "crlf": F.col("line").endswith("\r"),
        "empty_line": body == "",
        "empty_token": (body != "") & F.array_contains(pieces, ""),
        "quote": F.instr(body, '"') > 0,
        "repeated_item": F.size(cleaned) > F.size(F.array_distinct(cleaned)),
        "repeated_row": F.col("copies") > 1,
        "unprintable": body.rlike(r"[\t\r\n\[\]]"),
    }
    issues = F.array_compact(F.array(*[F.when(checks[code], F.lit(code)) for code in LINE_ISSUES]))
    flagged = grouped.select("source_file", "line_no", "line", issues.alias("issues"),
                             F.size(tokens).cast("int").alias("n_tokens")).where(F.size("issues") > 0)
    path = output_location(spark, "validate_basket_lines", out_dir)
    return write_once(flagged, path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.

_TOKENS = "list_filter(string_split(regexp_replace(line, '\\r$', ''), ','), lambda t: t <> '')"
_CLEAN = f"list_transform({_TOKENS}, lambda t: replace(t, ' ', ''))"

_NUMBERED = f"SELECT row_number() OVER () AS basket, {_CLEAN} AS items FROM basket_lines"
_EXPLODED = f"SELECT basket, unnest(items) AS item FROM ({_NUMBERED})"

BASKET_LINE_ITEMS_SQL = f"SELECT DISTINCT basket, item FROM ({_EXPLODED})"

BASKET_LINE_POSITIONS_SQL = (f"SELECT basket, item, row_number() OVER (PARTITION BY basket ORDER BY item) AS pos "
                             f"FROM ({_EXPLODED})")

BASKET_LINE_PARAMS_SQL = "SELECT count(*) AS n, count(*) // 100 AS m FROM basket_lines"

PARSE_BASKET_LINES_SQL = f"SELECT source_file, line_no, {_TOKENS} AS items FROM basket_lines"

CANONICAL_TEXT_BASKETS_SQL = f"""
SELECT source_file, line_no, list_sort(list_distinct({_CLEAN})) AS items,
       len(list_distinct({_CLEAN}))::INTEGER AS width FROM basket_lines"""

ITEM_COUNTS_SQL = f"""
WITH t AS ({_EXPLODED})
SELECT item, count(DISTINCT basket) AS baskets, count(*) AS occurrences FROM t GROUP BY item"""

MINE_BASKET_FILES_SQL = frequent_itemsets_sql(BASKET_LINE_ITEMS_SQL, BASKET_LINE_PARAMS_SQL, 4)

FREQUENT_ITEMSETS_WITH_REPEATS_SQL = frequent_itemsets_sql(
    BASKET_LINE_POSITIONS_SQL, BASKET_LINE_PARAMS_SQL, 4, positional=True)

RULE_LIFT_SQL = rules_sql(
    BASKET_LINE_ITEMS_SQL, BASKET_LINE_PARAMS_SQL, 3,
    "antecedent, consequent, support_count, antecedent_count, consequent_count, confidence, lift",
    "4 * support_count > antecedent_count", sizes=(3,))

RULES_FROM_LEVEL_FILES_SQL = rules_sql(
    BASKET_LINE_ITEMS_SQL, BASKET_LINE_PARAMS_SQL, 3,
    "itemset, antecedent, consequent, support_count, antecedent_count, confidence",
    "4 * support_count > antecedent_count", sizes=(3,))

RULES_WITH_REPEATS_SQL = (
    f"WITH {itemset_ctes(BASKET_LINE_POSITIONS_SQL, BASKET_LINE_PARAMS_SQL, 3, positional=True)}"
    f"{rule_ctes((3,))}\n"
    "SELECT itemset, antecedent, consequent, support_count, antecedent_count, confidence FROM rules "
    "WHERE 4 * support_count > antecedent_count")

INGEST_BASKET_LINES_SQL = f"""
WITH d AS (SELECT source_file, line_no, any_value(line) AS line FROM basket_lines GROUP BY 1, 2),
c AS (SELECT source_file, line_no,
             list_sort(list_distinct(list_filter({_CLEAN}, lambda x: x <> ''))) AS items FROM d)
SELECT source_file, line_no, items, len(items)::INTEGER AS width, len(items) = 0 AS is_empty FROM c"""

MERGED_ITEM_NAMES_SQL = """
SELECT replace(name, ' ', '') AS item, list_sort(list(DISTINCT name)) AS names,
       list_sort(list(product_id)) AS product_ids, count(*)::INTEGER AS n_products
FROM products GROUP BY 1 HAVING count(*) >= 2"""


def merged_item_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog names that become the same mining item once spaces are deleted."""
    products = read_table(spark, tables_dir, "products").select("product_id", "name")
    grouped = products.groupBy(clean_item("name").alias("item")).agg(
        F.array_sort(F.collect_set("name")).alias("names"),
        F.array_sort(F.collect_list("product_id")).alias("product_ids"),
        F.count(F.lit(1)).cast("int").alias("n_products"))
    return grouped.where(F.col("n_products") >= 2)

_UNPRINTABLE_SQL = "regexp_matches(array_to_string(itemset, ''), '[\\t\\r\\n,\\[\\]]')"

WRITE_LEVEL_TEXT_SQL = f"""
WITH {itemset_ctes(BASKET_LINE_ITEMS_SQL, BASKET_LINE_PARAMS_SQL, 4)},
p AS (SELECT k, CASE WHEN k = 1 THEN itemset[1] ELSE '[' || array_to_string(itemset, ', ') || ']' END AS key,
             support_count FROM freq WHERE NOT {_UNPRINTABLE_SQL})
SELECT k::INTEGER AS k, (row_number() OVER (PARTITION BY k ORDER BY key))::INTEGER AS rank,
       key || chr(9) || support_count::VARCHAR AS line
FROM p"""


def rule_report_sql(ctes: str) -> str:
    """Ranked report lines of the level-3 rules above 25 %, after CTEs ending in ``rules``."""
    return f"""
WITH {ctes},
kept AS (SELECT * FROM rules WHERE 4 * support_count > antecedent_count)
SELECT (row_number() OVER (ORDER BY '[' || array_to_string(itemset, ', ') || ']', antecedent))::INTEGER AS rank,
       '[' || array_to_string(antecedent, ', ') || ']==>[' || array_to_string(consequent, ', ') || '][' ||
       ((support_count::FLOAT / antecedent_count::FLOAT) * 100::FLOAT)::VARCHAR || ']' AS line
FROM kept"""


BASKET_FILE_RULE_REPORT_SQL = rule_report_sql(
    itemset_ctes(BASKET_LINE_ITEMS_SQL, BASKET_LINE_PARAMS_SQL, 3) + rule_ctes((3,)))

VALIDATE_BASKET_LINES_SQL = """
WITH g AS (SELECT source_file, line_no, any_value(line) AS line, count(*) AS copies FROM basket_lines GROUP BY 1, 2),
b AS (SELECT *, regexp_replace(line, '\\r$', '') AS body FROM g),
t AS (SELECT *, string_split(body, ',') AS pieces,
             list_filter(string_split(body, ','), lambda x: x <> '') AS tokens FROM b),
c AS (SELECT *, list_filter(list_transform(tokens, lambda x: replace(x, ' ', '')), lambda x: x <> '') AS cleaned
      FROM t),
f AS (SELECT source_file, line_no, line, len(tokens)::INTEGER AS n_tokens, list_filter([
        CASE WHEN len(list_filter(tokens, lambda x: replace(x, ' ', '') = '')) > 0 THEN 'blank_token' END,
        CASE WHEN suffix(line, chr(13)) THEN 'crlf' END,
        CASE WHEN body = '' THEN 'empty_line' END,
        CASE WHEN body <> '' AND list_contains(pieces, '') THEN 'empty_token' END,
        CASE WHEN contains(body, '"') THEN 'quote' END,
        CASE WHEN len(cleaned) > len(list_distinct(cleaned)) THEN 'repeated_item' END,
        CASE WHEN copies > 1 THEN 'repeated_row' END,
        CASE WHEN regexp_matches(body, '[\\t\\r\\n\\[\\]]') THEN 'unprintable' END], lambda x: x IS NOT NULL) AS issues
      FROM c)
SELECT source_file, line_no, line, issues, n_tokens FROM f WHERE len(issues) > 0"""
