"""Repeated lines, also with one word changed.

Lines are compared by their words. Two lines are one edit apart when a word was
replaced, inserted or deleted, and then they become equal once one word is
deleted from one or both. So every line emits the hashes of all its variants with
a word less, and equal variants meet in a join. One edit leaves the first or the
second half of a line whole; only lines that share a half with another one need
variants. A line goes when an earlier one is equal or one edit away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.llm.text_arrays import SPACED, Texts, range_hashes, text_slices, without_each, words
from basketminer.llm.text_rows import map_batches, wider_schema
from basketminer.runtime import materialize
from basketminer.sources.tables import read_table

# Shorter lines must be equal, unless the caller says otherwise: one word in a few is a large part of them, as in
# "Chapter 1" and "Chapter 2", and all lines of a single word are one edit apart.
MIN_EDIT_WORDS = 8
_LINE_FEED = 10


def _lines(texts: Texts) -> tuple[Texts, np.ndarray]:
    """The lines of all texts as texts of their own (their line feed stays), and each one's text."""
    ends = np.flatnonzero(texts.data == _LINE_FEED) + 1
    offsets = np.union1d(ends, texts.offsets)
    return Texts(texts.data, offsets), np.searchsorted(texts.offsets, offsets[:-1], "right") - 1


def line_table(docs: DataFrame, min_edit_words: int = MIN_EDIT_WORDS) -> DataFrame:
    """doc_id, line_no, line (hash of its words) and halves (none for short lines) for every line with words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in text_slices(batch.column(1)):
                lines, text = _lines(texts)
                found = words(lines, SPACED)
                a, b = found.bounds[:-1], found.bounds[1:]
                place = np.arange(len(text)) - np.searchsorted(text, text)
                n = b - a
                # Half of the shorter line of a pair; this line may be the longer one.
                halves = [range_hashes(found.hash, *ends) + np.uint64(k % 2)
                          for k, ends in enumerate(e for m in (n // 2, np.maximum(n - 1, 0) // 2) for e in ((a, a + m), (b - m, b)))]
                keep = np.flatnonzero(n)
                long = n[keep] >= min_edit_words - 1
                table = np.stack(halves, 1)[keep][long].view(np.int64)
                sizes = np.append(0, np.cumsum(np.where(long, 4, 0))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first).take(pa.array(text[keep])), pa.array(place[keep]),
                     pa.array(range_hashes(found.hash, a, b)[keep].view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(sizes), pa.array(table.ravel()))], schema.names)

    schema = wider_schema(docs, ["doc_id"], "line_no long, line long, halves array<long>")
    return map_batches(docs.select("doc_id", "text"), run, schema)


def line_variants(docs: DataFrame, min_edit_words: int = MIN_EDIT_WORDS) -> DataFrame:
    """For the lines named in each row's ``lines``: a row for each word left out, at ``place``, and one for the whole (-1)."""

    schema = wider_schema(docs, ["doc_id"], "line_no long, line long, key long, place long, text string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for row, (text, wanted) in enumerate(zip(batch.column(1), batch.column(2))):
                lines = text.as_py().split("\n")
                parts = []
                for number in wanted.as_py():
                    found = words(next(text_slices(pa.array([lines[number]])))[2], SPACED).hash
                    keys = without_each(found)
                    places = np.append(np.arange(len(found)), -1)
                    if len(found) < min_edit_words:
                        keys, places = keys[-1:], places[-1:]
                    line = range_hashes(found, np.zeros(1, int), np.array([len(found)]))
                    parts.append((np.full(len(keys), number), np.repeat(line, len(keys)), keys, places,
                                  [None] * (len(keys) - 1) + [lines[number]]))
                number, line, key, place, own = zip(*parts)
                number, line, key, place = map(np.concatenate, (number, line, key, place))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(np.full(len(key), row))), pa.array(number), pa.array(line.view(np.int64)),
                     pa.array(key.view(np.int64)), pa.array(place), pa.array([t for part in own for t in part], pa.string())],
                    schema.names)

    return map_batches(docs.select("doc_id", "text", "lines"), run, schema)


def one_edit_apart(a: list[str], b: list[str]) -> bool:
    """Whether the word lists differ by at most one word replaced, inserted or deleted."""
    if abs(len(a) - len(b)) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)) :] == b[k + (len(b) >= len(a)) :]


def _verified(pairs: DataFrame) -> DataFrame:
    """The pairs whose texts (own_text, other_text) really are one edit apart."""

    def split(value: pa.Scalar) -> list[bytes]:
        return value.as_py().encode().lower().split()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch.column("own_text"), batch.column("other_text"))
            yield batch.filter(pa.array([one_edit_apart(split(a), split(b)) for a, b in texts], pa.bool_()))

    return map_batches(pairs, run, pairs.schema)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_edit_words: int = MIN_EDIT_WORDS) -> DataFrame:
    """The lines to drop: doc_id, line_no, first_doc_id, first_line_no, edits.

    A line (numbered from 0 in its text) is dropped when an earlier one, by
    document id and line number, has the same words after lower-casing A-Z
    (edits 0), or words one edit away if the longer line has ``min_edit_words`` or
    more (edits 1); ``first`` is the earliest such line. Lines without words always
    stay, as do all lines of null and empty texts. Documents without an id come
    first; rows that repeat an id share their line numbers, so equal lines at the
    same place both stay. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    lines = materialize(line_table(docs, min_edit_words))
    here = F.struct("doc_id", "line_no")
    firsts = materialize(lines.groupBy("line").agg(F.min(here).alias("first"), F.min("halves").alias("halves")))

    halves = firsts.select("line", "first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b").select("half")
    chosen = halves.join(shared, "half", "left_semi").select("first").distinct()
    chosen = chosen.groupBy(F.col("first.doc_id").alias("_id")).agg(F.collect_list("first.line_no").alias("lines"))
    texts = docs.join(chosen, docs["doc_id"].eqNullSafe(F.col("_id"))).where(
        F.size(F.split("text", "\n", -1)) > F.array_max("lines"))
    variants = materialize(line_variants(texts, min_edit_words))

    # Lines that differ in one place are equal without it: each meets the earliest of them, not one another.
    shorter = variants.where("place >= 0").select("key", "place", "line", here.alias("at"))
    least = shorter.groupBy("key", "place").agg(F.min(F.struct("at", "line")).alias("other"), F.count(F.lit(1)).alias("n")).where("n > 1")
    replaced = shorter.join(materialize(least), ["key", "place"]).where("other.at < at").select("line", "other")
    # A line that equals another one without a word: the later of the two meets the earlier.
    whole = variants.where("place = -1").select("key", F.struct(here.alias("at"), "line").alias("short"))
    inserted = shorter.select("key", F.struct("at", "line").alias("long")).join(whole, "key").where("long.at <> short.at")
    inserted = inserted.select(F.greatest("long", "short")["line"].alias("line"), F.least("long", "short").alias("other"))
    near = replaced.union(inserted).groupBy("line").agg(F.min("other").alias("other"))
    text_of = variants.where("place = -1").groupBy("line").agg(F.min("text").alias("text"))
    near = near.join(text_of.withColumnRenamed("text", "own_text"), "line")
    near = near.withColumn("_other", F.col("other.line")).join(
        text_of.select(F.col("line").alias("_other"), F.col("text").alias("other_text")), "_other")
    near = _verified(near.select("line", F.col("other.at").alias("near"), "own_text", "other_text")).select("line", "near")

    known = materialize(firsts.select("line", "first").join(near, "line", "left"))
    earliest = F.least("first", "near")
    found = lines.join(known, "line").where(~here.eqNullSafe(F.col("first")) | F.col("near").isNotNull())
    return found.select("doc_id", "line_no", earliest["doc_id"].alias("first_doc_id"), earliest["line_no"].alias("first_line_no"),
                        (earliest == F.col("near")).cast("int").alias("edits")).fillna(0, ["edits"])


def drop_lines(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents (doc_id, text, ...) without the dropped lines (doc_id, line_no)."""
    gone = dropped.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line_no").alias("_gone"))
    rows = docs.join(gone, docs["doc_id"].eqNullSafe(F.col("_id")), "left")
    kept = F.filter(F.split("text", "\n", -1), lambda line, k: ~F.array_contains("_gone", k.cast("long")))
    return rows.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))).drop("_id", "_gone")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated lines of the whole ``documents`` table."""
    return repeated_lines(read_table(spark, tables_dir, "documents"))
