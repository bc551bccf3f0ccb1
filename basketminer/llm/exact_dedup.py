"""Exact duplicates by chunk recipes.

A text is cut at content-defined places (line ends by default), so equal
texts give equal chunks. Each chunk gets a 64-bit identifier, checked against
the SHA-256 of every chunk that has it, and a document becomes its recipe: the
ordered list of its chunks' identifiers. Documents are equal when their recipes
are. The long texts are read once and never shuffled; only recipes move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.runtime import materialize
from basketminer.sources.tables import read_table

EXACT_DUPLICATES_SQL = """
WITH d AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
  FROM documents
)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(t) AS text_sha256
FROM d WINDOW w AS (PARTITION BY t)
"""


def lower_ascii(text: Column) -> Column:
    """A-Z to a-z; all other characters stay, null becomes the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def document_recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", boundary: str = "\n") -> DataFrame:
    """Each document's id, ``text_sha256`` and ``chunks``: an array of (id, digest) in text order.

    ``boundary`` is the pattern at which texts are cut.
    """
    normal = docs.select(F.col(id_col).alias("doc_id"), lower_ascii(F.col(text_col)).alias("t"))
    chunk = lambda c: F.struct(F.xxhash64(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest"))
    return normal.select("doc_id", F.sha2("t", 256).alias("text_sha256"),
                         F.transform(F.split("t", boundary, -1), chunk).alias("chunks"))


def shared_identifiers(recipes: DataFrame) -> DataFrame:
    """Chunk identifiers that stand for two or more different chunks (column ``id``); almost always none."""
    chunks = recipes.select(F.explode("chunks").alias("c")).select("c.id", "c.digest")
    seen = chunks.groupBy("id").agg(F.min("digest").alias("least"), F.max("digest").alias("most"))
    return seen.where("least != most").select("id")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as the empty text, and empty texts equal each other. Of each group the row
    with the largest id stays. Rows that repeat an id within a group are all
    marked as kept; a null id stays only in a group without other ids. No other
    column is read, so extra columns never clash.
    """
    recipes = materialize(document_recipes(docs, id_col, text_col))
    # A chance match of two 64-bit identifiers is settled by the whole text's digest. About M**2 / 2**65 of M
    # chunks are affected: some hundred thousand identifiers, a few megabytes, at 10**12 chunks.
    shared = shared_identifiers(recipes).agg(F.collect_set("id"))
    ids = F.col("chunks.id")
    rows = recipes.select("doc_id", "text_sha256", ids.alias("recipe"),
                          F.when(F.arrays_overlap(ids, shared.scalar()), F.col("text_sha256")).otherwise("").alias("extra"))
    # Stored, so that the join deals out both sides anew and can split the rows of a very large group.
    groups = materialize(rows.groupBy("recipe", "extra").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return rows.join(groups, ["recipe", "extra"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates of the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
