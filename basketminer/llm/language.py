"""Language identification by compression.

For each language a raw-content dictionary for zstandard is filled with sample
texts. A text is compressed with every dictionary; the language whose dictionary
gives the smallest result wins. A result's size is a code length, so the sizes
also give a probability, which is low when the margin is narrow.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketminer.llm.text_rows import fold, map_batches, wider_schema
from basketminer.sources.tables import read_table

# Bounds of the sample for one language: texts drawn by the hash of their id, and bytes of its dictionary.
SAMPLE_TEXTS = 150
DICTIONARY_BYTES = 256 << 10
# Characters that one text gives to its language's dictionary, from its middle; predictions read whole texts.
EXCERPT_CHARS = 8 << 10
ACCEPT_FROM = 0.9

# Letters, and a few signs such as fractions that count as word characters, too.
_WORD = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    return any(m.group().isalpha() for m in _WORD.finditer(text))


def fit_dictionaries(docs: DataFrame, texts: int = SAMPLE_TEXTS, most_bytes: int = DICTIONARY_BYTES,
                     excerpt: int = EXCERPT_CHARS, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """A dictionary per language, from at most ``texts`` texts of any length and ``most_bytes`` bytes.

    Longer texts than ``excerpt`` characters give that many from their middle.
    """
    known = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    known = known.select(F.col(id_col).alias("_id"), F.col(lang_col).alias("_lang"), F.length(text_col).alias("_n"))
    order = Window.partitionBy("_lang").orderBy(F.xxhash64("_id"), "_id")
    drawn = known.withColumn("_k", F.row_number().over(order)).where(F.col("_k") <= texts)
    rows = (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .join(F.broadcast(drawn), "_id").withColumn("_from", F.greatest((F.col("_n") - excerpt) / 2, F.lit(0)).cast("int") + 1)
        .select("_id", "_lang", "_k", F.substring("_text", F.col("_from"), F.lit(excerpt)).alias("_text"))
        .dropDuplicates(["_id"]).collect()
    )
    found: dict[str, bytes] = {}
    for row in sorted(rows, key=lambda r: (r["_lang"], r["_k"])):
        own, more = found.get(row["_lang"], b""), row["_text"].encode() + b"\n"
        if len(own) + len(more) <= most_bytes:
            found[row["_lang"]] = own + more
    return found


def predict_language(docs: DataFrame, dictionaries: dict[str, bytes], kept: list[str], text_col: str = "text",
                     level: int = 3, accept_from: float = ACCEPT_FROM) -> DataFrame:
    """The ``kept`` columns with lang_pred, score (0 to 1) and accepted, for every whole text.

    Null texts and texts without letters are ``und`` with score 0. ``accepted``
    is false where the margin between the best two languages is too narrow.
    """
    langs = sorted(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = []
        for lang in langs:
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            coders.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False))
        for batch in batches:
            named, scores = [], []
            for value in batch.column(len(kept)):
                text = value.as_py()
                if not text or not langs or not has_letter(text):
                    named.append("und")
                    scores.append(0.0)
                    continue
                raw = text.encode()
                sizes = np.array([len(c.compress(raw)) for c in coders], float)
                best = int(sizes.argmin())
                named.append(langs[best])
                scores.append(float(1 / np.exp2(-8 * np.minimum(sizes - sizes[best], 100)).sum()))
            rows = [batch.column(k) for k in range(len(kept))]
            accepted = pa.array([s >= accept_from for s in scores], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [*rows, pa.array(named, pa.string()), pa.array(scores, pa.float64()), accepted],
                [*kept, "lang_pred", "score", "accepted"])

    return map_batches(docs.select(*kept, F.col(text_col).alias("_text")),
        run, wider_schema(docs, kept, "lang_pred string, score double, accepted boolean"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, held_out, lang_pred, score, accepted for every document; fold 2 of 4 is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    found = predict_language(docs, fit_dictionaries(docs.where(fold("doc_id", 4) != 2)), ["doc_id"])
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "accepted")
