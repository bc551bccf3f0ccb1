"""Allow and block lists for web addresses.

The listed addresses (a host and the beginning of a path) form a blocked Bloom
filter: each sets a few bits of one 64-bit word. Every page address yields the
listed forms that could fit it; those that pass the filter go to an exact join
with the list, which removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.llm.exact_dedup import lower_ascii
from basketminer.sources.tables import read_table

# Words of the filter at most: 8 MB. A longer list only lets more false positives through to the exact join.
MOST_WORDS = 1 << 20

# Host, beginning of the path, verdict: English pages of example.com are blocked except on www, as are
# Spanish and French pages of .net hosts; the rest of .com is allowed.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

PAGE_VERDICTS_SQL = """
WITH rules(rule_host, rule_path, action) AS (VALUES
  ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
p AS (SELECT page_id,
  translate(coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', 1), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
  coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', 2), '') AS path FROM pages)
SELECT page_id, host, path, max_by(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
       coalesce(max_by(action, length(rule_host || rule_path)), 'allow') AS verdict
FROM p LEFT JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
GROUP BY ALL
"""


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without ``://``."""
    pattern = "://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return lower_ascii(part(1)), part(2)


def _word_and_bits(key: Column, words: int) -> tuple[Column, Column]:
    """The filter word of a key, and the four bits that it sets there."""
    h = F.xxhash64(key, F.lit("bits"))
    bits = F.lit(0).cast("long")
    for k in range(4):
        place = F.shiftrightunsigned(h, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return F.xxhash64(key).bitwiseAND(F.lit(words - 1)), bits


def bloom_words(keys: DataFrame, key_col: str, words: int) -> DataFrame:
    """A blocked Bloom filter of ``words`` (a power of two) 64-bit words, as one array in one row."""
    word, bits = _word_and_bits(F.col(key_col), words)
    filled = keys.select(word.alias("word"), bits.alias("bits")).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    every = keys.sparkSession.range(words).join(filled, F.col("id") == F.col("word"), "left")
    entries = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return every.agg(entries["bits"])


def judge_addresses(pages: DataFrame, rules: DataFrame, unlisted: str = "allow", id_col: str = "page_id",
                    url_col: str = "url") -> DataFrame:
    """page_id, host, path, rule, verdict for every page row.

    ``rules`` has host, path and action. A rule fits its host and all
    subdomains when the address's path begins with the rule's path; the longest
    rule wins, and addresses that no rule fits get the ``unlisted`` verdict and
    a null rule. Of repeated rules the alphabetically last action counts; rules
    with nulls are ignored. Null addresses and those without ``://`` have an
    empty host and path. Other columns of ``pages`` are not read.
    """
    listed = rules.dropna(subset=["host", "path"]).groupBy(F.concat("host", "path").alias("rule")).agg(
        F.max("action").alias("action"), F.first(F.length("path")).alias("path_chars"))
    words = 64
    while words < min(listed.count() // 4, MOST_WORDS):
        words *= 2
    # At most one entry for each length that a path can have.
    lengths = listed.agg(F.collect_set("path_chars")).scalar()

    host, path = address_parts(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    addresses = parts.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    suffix = lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    forms = (
        addresses.select("host", "path", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), suffix)).alias("upper"))
        .select("host", "path", "upper", F.explode(lengths).alias("n"))
        .where(F.length("path") >= F.col("n"))
        .select("host", "path", F.concat("upper", F.substring("path", F.lit(1), F.col("n"))).alias("rule"))
    )
    word, bits = _word_and_bits(F.col("rule"), words)
    found = F.get(bloom_words(listed, "rule", words).scalar(), word.cast("int"))
    possible = forms.where(found.bitwiseAND(bits) == bits)
    best = possible.join(listed, "rule").groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule").alias("n"), "rule", "action")).alias("best"))
    return parts.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.action", F.lit(unlisted)).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of ``PAGE_RULES`` on the whole ``pages`` table."""
    names = ("host", "path", "action")
    rows = [F.struct(*(F.lit(v).alias(n) for n, v in zip(names, rule))) for rule in PAGE_RULES]
    rules = spark.range(1).select(F.inline(F.array(*rows)))
    return judge_addresses(read_table(spark, tables_dir, "pages"), rules)
