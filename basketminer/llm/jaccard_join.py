"""Near duplicates: all documents connected by word-shingle sets with a high Jaccard similarity.

1 - Jaccard is a metric on sets, and the join uses it as one. Equal sets are one
point. A set can only have a near neighbour if most of its shingles also occur in
other sets, and near neighbours share one of their rarest shingles, so every such
shingle spans a region of the space. In each region the most central set is the
pivot; all others are measured against it and join it if they are near. By the
triangle inequality two sets can be near only if their distances to the pivot
differ by no more than the limit; such pairs, unless they are connected already,
are measured by further pivots of the region, four times as many in each round,
until no region has an unmeasured pair left. The result is exact, and a region of
thousands of near copies costs about one measurement per set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.llm.components import connected_components
from basketminer.llm.text_arrays import SPACED, Texts, mix, shingles, text_slices, words
from basketminer.llm.text_rows import map_batches, map_texts
from basketminer.runtime import materialize, materialize_sized
from basketminer.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# Shingles whose sets are gathered in one task.
PART_SHINGLES = 1_500_000
# A shingle in about this share of all documents is common; there are at most 2 / share * (mean set size) of them.
COMMON_SHARE = 1 / 200


def set_ids(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit number for each set of shingles, the same for equal sets."""
    total = np.append(np.uint64(0), np.cumsum(mix(values + np.uint64(1)), dtype=np.uint64))
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def shingle_sets(docs: DataFrame, kept: list[str], text_col: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """The ``kept`` columns with n_shingles and set_id of every row."""

    def measure(texts: Texts) -> list[np.ndarray]:
        values, bounds = shingles(words(texts, SPACED), size)
        return [np.diff(bounds), set_ids(values, bounds)]

    return map_texts(docs, measure, "n_shingles long, set_id long", kept, text_col)


def common_shingles(docs: DataFrame, documents: int, text_col: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles in a large share of the documents, sorted, and their counts.

    A shingle that is common overall is common in some slice, so only those are reported and added up.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in text_slices(batch.column(0)):
                values, _ = shingles(words(texts, SPACED), size)
                found, count = np.unique(values, return_counts=True)
                often = count >= max(4, COMMON_SHARE * (last - first))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[often].view(np.int64)), pa.array(count[often])], ["shingle", "n"])

    counted = map_batches(docs.select(text_col), run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    table = counted.where(F.col("n") >= max(4, COMMON_SHARE / 2 * documents)).toArrow()
    shingle, n = table["shingle"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(shingle)
    return shingle[order], n[order]


def repeated_shingles(docs: DataFrame, parts: int, common: tuple[np.ndarray, np.ndarray], text_col: str = "text",
                      size: int = SHINGLE_WORDS) -> DataFrame:
    """set_id, n (its shingles), shingle, sets: for every shingle of a set that other sets have too.

    ``sets`` is the number of sets with the shingle, or a larger number for a
    common one. Shingles travel in blocks of a few bytes each: a part of the
    shingle space gets, from each slice of texts, its shingles set by set.
    Common shingles need no counting, so they stay with the set and never meet.
    A task sends each set once, however many copies of its text it reads.
    """
    usual, counts = common
    spread = np.uint64(parts)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = np.zeros(0, np.int64)
        for batch in batches:
            for _, _, texts in text_slices(batch.column(0)):
                values, bounds = shingles(words(texts, SPACED), size)
                ids, first = np.unique(set_ids(values, bounds), return_index=True)
                new = ~np.isin(ids, sent)
                ids, first = ids[new], first[new]
                sent = np.union1d(sent, ids)
                n = np.diff(bounds)[first]
                owner = np.repeat(np.arange(len(first)), n)
                at = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(bounds[first], n)
                values = values[at]
                number = np.minimum(np.searchsorted(usual, values), max(len(usual) - 1, 0))
                is_common = usual[number] == values if len(usual) else np.zeros(len(values), bool)
                part = (values % spread).astype(np.int64)
                part[is_common] = -1 - (ids[owner[is_common]] % parts)
                value = (values // spread) & np.uint64(2**48 - 1)
                value[is_common] = number[is_common]
                order = np.argsort(part, kind="stable")
                part, owner, value = part[order], owner[order], value[order]
                edges = np.append(np.flatnonzero(np.diff(part, prepend=part[:1] - 1)), len(part))
                rows = []
                for a, b in zip(edges[:-1], edges[1:]):
                    new = np.flatnonzero(np.diff(owner[a:b], prepend=-1))
                    own = owner[a:b][new]
                    rows.append((int(part[a]), ids[own].tobytes(), n[own].astype(np.uint32).tobytes(),
                                 np.diff(new, append=b - a).astype(np.uint32).tobytes(),
                                 value[a:b].astype(np.uint32).tobytes(),
                                 (value[a:b] >> np.uint64(32)).astype(np.uint16).tobytes()))
                kinds = [pa.int64(), *[pa.binary()] * 5]
                columns = list(zip(*rows)) or [()] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["part", "ids", "n", "runs", "low", "high"])

    def count(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        part = key[0].as_py()
        ids, n, runs, low, high = (
            np.frombuffer(b"".join(rows[c].to_pylist()), kind)
            for c, kind in (("ids", np.int64), ("n", np.uint32), ("runs", np.uint32), ("low", np.uint32), ("high", np.uint16)))
        owner = np.repeat(np.arange(len(ids)), runs)
        value = low.astype(np.uint64) | high.astype(np.uint64) << np.uint64(32)
        order = np.lexsort((ids[owner], value))
        value, owner = value[order], owner[order]
        new = np.ones(len(value), bool)  # a set can come from several slices
        new[1:] = (value[1:] != value[:-1]) | (ids[owner[1:]] != ids[owner[:-1]])
        value, owner = value[new], owner[new]
        if part < 0:
            number = value.astype(np.int64)
            value, sets = usual[number] // spread & np.uint64(2**48 - 1), (1 << 40) + counts[number]
            rest = usual[number] % spread
        else:
            edges = np.append(np.flatnonzero(np.diff(value, prepend=value[:1] + np.uint64(1))), len(value))
            sets = np.repeat(np.diff(edges), np.diff(edges))
            more = sets > 1
            value, owner, sets, rest = value[more], owner[more], sets[more], np.uint64(part)
        shingle = (value * spread + rest).view(np.int64)
        return pa.table({"set_id": ids[owner], "n": n[owner].astype(np.int64), "shingle": shingle, "sets": sets.astype(np.int64)})

    blocks = map_batches(docs.select(text_col),
        send, "part long, ids binary, n binary, runs binary, low binary, high binary")
    return blocks.groupBy("part").applyInArrow(count, "set_id long, n long, shingle long, sets long")


def _may_be_near(overlap: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of n and m shingles with this overlap have the similarity."""
    return overlap * (100 + percent) >= (n + m) * percent


def near_sets(repeated: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``node`` and ``root`` of all sets that are connected with another by near pairs."""
    # Rarest shingles first, those of no other set before all. At most n - ceil(percent * n) of them can be missing
    # in a near set, so one more must hold a shared one.
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.size("shingles"))
    sets = materialize(
        repeated.groupBy("set_id", "n").agg(F.array_sort(F.collect_list(F.struct("sets", "shingle")))["shingle"].alias("shingles"))
        .where(F.size("shingles") * 100 >= F.col("n") * percent)
    )
    spans = sets.select("set_id", "n", (F.col("n") - F.size("shingles")).alias("own"),
                        F.posexplode(F.slice("shingles", F.lit(1), prefix.cast("int"))).alias("place", "region"))
    # What a set can share with another of the region if the region's shingle is the first that they share.
    members = spans.select("region", "set_id", "n", (F.col("n") - F.col("own") - F.col("place")).alias("rest"), "own")
    regions = members.groupBy("region").agg(
        F.count(F.lit(1)).alias("members"), F.min(F.struct("own", "set_id", "n", "rest")).alias("pivot")).where("members > 1")
    members = materialize(members.join(regions, "region"))

    near = lambda a, b: F.col(f"{a}n") * 100 >= F.col(f"{b}n") * percent
    pairs = members.where("set_id <> pivot.set_id").select(
        F.col("pivot.set_id").alias("a"), F.col("set_id").alias("b"), F.col("pivot.n").alias("an"), F.col("n").alias("bn"),
        F.least("rest", "pivot.rest").alias("most"))
    pairs = pairs.where(near("a", "b") & near("b", "a") & _may_be_near(F.col("most"), F.col("an"), F.col("bn"), percent))
    measured = materialize(measure_pairs(pairs.select("a", "b", "an", "bn").distinct(), sets))
    links = measured.where(_may_be_near(F.col("overlap"), F.col("an"), F.col("bn"), percent)).select("a", "b")
    roots = materialize_sized(connected_components(links))

    # Distances to the region's pivot, where they were measured, bound those between its members.
    distance = measured.select(F.col("a").alias("pivot_id"), F.col("b").alias("set_id"),
                               (1 - F.col("overlap") / (F.col("an") + F.col("bn") - F.col("overlap"))).alias("distance"))
    order = F.shiftrightunsigned(F.xxhash64("set_id"), 11) / F.lit(float(1 << 53))
    rest = members.where("set_id <> pivot.set_id").select(
        "region", "set_id", "n", "rest", "members", F.col("pivot.set_id").alias("pivot_id"), order.alias("turn"))
    rest = materialize_sized(rest.join(distance, ["pivot_id", "set_id"], "left").drop("pivot_id"))
    pivots = 1
    while rest.rows:
        pivots *= 4
        placed = rest.df.join(roots.df.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
            "root", F.coalesce("root", "set_id"))
        # Regions whose members are all connected are finished, as are those whose members have all been pivots.
        split = placed.groupBy("region").agg(F.min("root").alias("l"), F.max("root").alias("m")).where("l <> m").select("region")
        placed = materialize_sized(placed.join(split, "region"))
        if not placed.rows:
            break
        turn = F.col("turn") * F.col("members")
        first = placed.df.where((turn < pivots) & (turn >= (pivots // 4 if pivots > 4 else 0)))
        first = first.select("region", *(F.col(c).alias(f"a_{c}") for c in ("set_id", "n", "rest", "turn", "distance", "root")))
        pairs = first.join(placed.df, "region").where("a_root <> root AND (turn > a_turn OR turn = a_turn AND set_id > a_set_id)")
        pairs = pairs.where(
            _may_be_near(F.least("rest", "a_rest"), F.col("n"), F.col("a_n"), percent)
            & (F.col("n") * 100 >= F.col("a_n") * percent) & (F.col("a_n") * 100 >= F.col("n") * percent)
            & F.coalesce(F.abs(F.col("distance") - F.col("a_distance")) <= 1 - percent / 100 + 1e-9, F.lit(True)))
        pairs = pairs.select(F.col("a_set_id").alias("a"), F.col("set_id").alias("b"), F.col("a_n").alias("an"), F.col("n").alias("bn"))
        measured = measure_pairs(pairs.distinct(), sets)
        links = materialize_sized(
            measured.where(_may_be_near(F.col("overlap"), F.col("an"), F.col("bn"), percent)).select("a", "b"))
        if links.rows:
            roots = materialize_sized(connected_components(links.df.union(roots.df.select("node", "root"))))
        rest = materialize_sized(placed.df.drop("root").where(turn >= pivots))
    return roots.df


def measure_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids with their ``overlap``, the number of shingles in both."""
    of = lambda side: sets.select(F.col("set_id").alias(side), F.col("shingles").alias(f"{side}_shingles"))
    return pairs.join(of("b"), "b").join(of("a"), "a").withColumn(
        "overlap", F.size(F.array_intersect("a_shingles", "b_shingles")).cast("long")).drop("a_shingles", "b_shingles")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS,
                    percent: int = SIMILAR_PERCENT, kept: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the ``kept`` columns, n_shingles and component_id for every row, as in ``first_of_component``."""
    found = first_of_component(docs, id_col, text_col, size, percent, kept)
    return found.select("doc_id", *kept, "n_shingles", F.col("first.doc_id").alias("component_id"))


def first_of_component(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS,
                       percent: int = SIMILAR_PERCENT, kept: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the ``kept`` columns and n_shingles of every row, with the ``first`` row of its component.

    ``first`` holds that row's doc_id and ``kept`` columns. It is the smallest by
    these, in this order, where rows without an id come last.

    Two documents are linked when their sets of distinct ``size``-word shingles
    have a Jaccard similarity of ``percent`` or more; a component is
    all that a document reaches by links. A document of fewer words has
    one shingle, all its words; one without words or text has none and is linked
    with nothing. Rows that repeat an id have the same component only if they
    are linked. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), *kept, F.col(text_col).alias("text"))
    rows = materialize_sized(shingle_sets(docs, ["doc_id", *kept], "text", size))
    total = rows.df.agg(F.sum("n_shingles")).first()[0] or 0
    parts = max(1, -(-total // PART_SHINGLES))
    repeated = repeated_shingles(docs, parts, common_shingles(docs, rows.rows, "text", size), "text", size)
    roots = near_sets(repeated, percent)

    # The smallest document of each set, then of each component: both are minimums before any row is joined.
    own = F.struct(F.col("doc_id").isNull().alias("_no_id"), "doc_id", *kept)
    sets = rows.df.where("n_shingles > 0").groupBy("set_id").agg(F.min(own).alias("least"))
    placed = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    placed = materialize(placed)
    least = materialize(placed.groupBy("root").agg(F.min("least").alias("first")))
    named = materialize(placed.join(least, "root").select("set_id", "first"))
    return rows.df.withColumn("set_id", F.when(F.col("n_shingles") > 0, F.col("set_id"))).join(named, "set_id", "left").select(
        "doc_id", *kept, "n_shingles", F.coalesce("first", own).alias("first"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates in the whole ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
