"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; its result is
stored as Parquet and read again as the next stage's documents. All but the last
return the columns of ``documents``. A row whose id and text equal another's is
the same document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.llm.decontamination import find_benchmark_passages
from basketminer.llm.exact_dedup import exact_duplicates, lower_ascii
from basketminer.llm.jaccard_join import first_of_component
from basketminer.llm.packing import pack_documents
from basketminer.llm.toxicity import REJECT_FROM, score_toxicity, train_toxicity
from basketminer.runtime import materialize
from basketminer.sources.tables import read_table


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one struct beside its text, so that no column can clash with an operator's."""
    return docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs["text"].alias("text"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose id and text are not among the dropped ones (_id, _text_hash)."""
    same = docs["doc_id"].eqNullSafe(dropped["_id"]) & F.xxhash64(docs["text"]).eqNullSafe(dropped["_text_hash"])
    return docs.join(dropped, same, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the rejection limit of a model fitted on the labelled ones."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    scored = score_toxicity(_whole_rows(docs), model, ["row"])
    return scored.where(F.col("score") < REJECT_FROM).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts: that with the largest id."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha")).distinct()
    keyed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs["doc_id"].alias("_own"),
                        F.sha2(lower_ascii(docs["text"]), 256).alias("_own_sha"))
    found = keyed.join(kept, F.col("_own").eqNullSafe(F.col("_id")) & (F.col("_own_sha") == F.col("_sha")), "left_semi")
    return found.dropDuplicates(["_own", "_own_sha"]).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component of near duplicates: that with the smallest id, then text hash; null ids come last."""
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("_text_hash"))
    found = first_of_component(keyed, kept=("_text_hash",)).where(
        "NOT (first.doc_id <=> doc_id AND first._text_hash <=> _text_hash)")
    return _without(docs, materialize(found.select(F.col("doc_id").alias("_id"), "_text_hash")))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = find_benchmark_passages(_whole_rows(docs), read_table(spark, sf_dir, "benchmark"), ["row"])
    return found.where(F.size("items") == 0).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces, placed in sequences."""
    return pack_documents(docs, ["doc_id"])


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the whole ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
