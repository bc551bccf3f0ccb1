"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

Only distinct fingerprints are compared. The search follows the generalised
pigeonhole principle: bits that tend to agree are put in the same part, and parts
get thresholds that add up to the distance minus the number of parts plus one
(-1 leaves a part out). Two fingerprints within the distance then keep to the
threshold in at least one part. A dynamic program deals out the thresholds so that
the fewest candidates are expected. Fingerprints that meet in a part's value are
candidates and are verified.

A value that very many fingerprints have, as in a large group of near copies, isn't
searched pair by pair. Two numbers that differ in at most 2r bits have a number
between them that is within r bits of both, so such fingerprints are grouped by all
numbers within r bits: a group holds no more members than such numbers, and all of
them are near each other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.llm.components import connected_components
from basketminer.llm.text_arrays import LOWER, SPACED, Texts, spans
from basketminer.llm.text_rows import map_batches, map_texts
from basketminer.runtime import materialize, materialize_sized
from basketminer.sources.tables import read_table

SHINGLE_WORDS = 3
BITS_APART = 2
BITS = 64
SEED = 42
# Shingles whose bits are held at once.
CHUNK = 1 << 18


def shingle_spans(texts: Texts, size: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased words with one space between them, and start, end and text of each shingle in it."""
    low = LOWER[texts.data]
    start, end = spans(texts, low, SPACED)
    kept = SPACED[low]
    after = end[end < len(low)]
    after = after[~kept[after]]
    kept[after] = True
    low[after] = 0x20
    place = np.append(0, np.cumsum(kept))
    start, end = place[start], place[end]
    bounds = np.searchsorted(start, place[texts.offsets])
    counts = np.diff(bounds)
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), shingles)
    first = np.arange(len(text)) + np.repeat(bounds[:-1] - np.append(0, np.cumsum(shingles)[:-1]), shingles)
    last = np.minimum(first + size, bounds[1:][text]) - 1
    return low[kept].tobytes(), start[first], end[last], text


def fingerprints(texts: Texts, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Each text's SimHash: a bit is 1 if it is set in over half the hashes of its shingles, repeats included."""
    joined, start, end, text = shingle_spans(texts, size)
    ones = np.zeros((len(texts), BITS), np.int64)
    digest = xxhash.xxh64_intdigest
    for lo in range(0, len(text), CHUNK):
        spans_here = zip(start[lo : lo + CHUNK].tolist(), end[lo : lo + CHUNK].tolist())
        owner = text[lo : lo + CHUNK]
        hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in spans_here), np.uint64, len(owner))
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        ones[owner[first]] += np.add.reduceat(bits_of(hashes), first, axis=0, dtype=np.int64)
    over_half = 2 * ones > np.bincount(text, minlength=len(texts))[:, None]
    return np.packbits(over_half, axis=1, bitorder="little").view("<u8").ravel()


def bits_of(values: np.ndarray) -> np.ndarray:
    """One row of 0 and 1 for each 64-bit number, lowest bit first."""
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def common_bits(points: DataFrame) -> np.ndarray:
    """How many of all fingerprints (column ``point``) have bits a and b both set, for every a and b."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for lo in range(0, len(values), CHUNK):
                rows = bits_of(values[lo : lo + CHUNK]).astype(np.float32)
                total += rows.T @ rows
        a, b = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(total[a, b].astype(np.int64))], ["a", "b", "n"])

    both = np.zeros((BITS, BITS))
    for row in map_batches(points.select("point"), run, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")).collect():
        both[row["a"], row["b"]] = row["n"]
    return both


def agreement(both: np.ndarray, points: int) -> np.ndarray:
    """The chance that two random fingerprints agree in bits a and b; on the diagonal, in bit a."""
    one = np.diag(both) / points
    p11 = both / points
    p10 = one[:, None] - p11
    p01 = one[None, :] - p11
    pairs = p11**2 + p10**2 + p01**2 + (1 - p11 - p10 - p01) ** 2
    np.fill_diagonal(pairs, one**2 + (1 - one) ** 2)
    return pairs


def correlated_parts(agree: np.ndarray, parts: int) -> list[list[int]]:
    """Deals the bits out to parts of equal width; each part takes the bits that agree most often with those it has."""
    single = np.diag(agree)
    excess = agree - np.outer(single, single)
    np.fill_diagonal(excess, 0)
    free, found = set(range(BITS)), []
    for k in range(parts):
        width = (BITS - sum(map(len, found))) // (parts - k)
        rest = sorted(free)
        part = [max(rest, key=lambda b: (single[b], excess[b, rest].sum()))]
        free.remove(part[0])
        while len(part) < width:
            part.append(max(sorted(free), key=lambda b: excess[b, part].max()))
            free.remove(part[-1])
        found.append(part)
    return found


def within_chances(agree: np.ndarray, part: Sequence[int], most: int) -> list[float]:
    """The estimated chance that two random fingerprints differ in at most 0, 1, ... ``most`` bits of the part.

    Each bit's chance to differ is taken given that the earlier bit it goes with most closely agrees.
    """
    differing = np.zeros(most + 1)
    differing[0] = 1
    for k, b in enumerate(part):
        same = agree[b, b] if k == 0 else max(agree[b, a] / agree[a, a] for a in part[:k])
        differing = differing * same + np.append(0, differing[:-1]) * (1 - same)
    return np.cumsum(differing).tolist()


def ball(width: int, radius: int) -> int:
    """How many numbers of ``width`` bits are within ``radius`` bits of one."""
    return sum(comb(width, r) for r in range(radius + 1))


def allocate(costs: Sequence[Sequence[float]], total: int) -> tuple[float, list[int]]:
    """The cheapest thresholds with the given sum, as (cost, thresholds); costs[i][t] is that of t in part i, -1 is free."""
    best = {0: (0.0, [])}
    for part in costs:
        longer: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, len(part)):
                option = (cost + (part[t] if t >= 0 else 0.0), [*chosen, t])
                longer[spent + t] = min(longer.get(spent + t, option), option)
        best = longer
    return best[total]


def plan_parts(both: np.ndarray, points: int, bits_apart: int) -> list[tuple[list[int], int]]:
    """Parts of the bits with their thresholds; parts that need no search are left out.

    The cost of a part is its keys and expected candidates per fingerprint. Every number of parts is tried.
    """
    agree = agreement(both, points)
    crowd = ball(BITS, bits_apart // 2)
    plans = []
    for number in range(1, bits_apart + 2):
        parts = correlated_parts(agree, number)
        costs = [[ball(len(part), t) + min(points * chance / 2, crowd)
                  for t, chance in enumerate(within_chances(agree, part, bits_apart))] for part in parts]
        cost, thresholds = allocate(costs, bits_apart - number + 1)
        plans.append((cost, [(part, t) for part, t in zip(parts, thresholds) if t >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def flips(value: Column, places: Sequence[int], radius: int) -> Column:
    """An array of the value and all numbers that differ from it in at most ``radius`` of the given bits."""
    masks = [sum(1 << b for b in some) for r in range(radius + 1) for some in combinations(places, r)]
    return F.transform(F.array(*(F.lit(_signed(m)) for m in masks)), lambda m: value.bitwiseXOR(m))


def near_points(points: DataFrame, bits_apart: int = BITS_APART) -> DataFrame:
    """Links (a, b) that connect all 64-bit numbers of the column ``point`` that differ in at most ``bits_apart`` bits.

    Every link joins two such numbers, and any two such numbers are connected by links. The distance must be even.
    """
    if bits_apart % 2:
        raise ValueError("bits_apart must be even")
    points = materialize_sized(points.select("point").distinct())
    spark = points.df.sparkSession
    if points.rows < 2:
        return spark.createDataFrame([], "a long, b long")
    keys = []
    for k, (part, t) in enumerate(plan_parts(common_bits(points.df), points.rows, bits_apart)):
        value = F.col("point").bitwiseAND(F.lit(_signed(sum(1 << b for b in part))))
        for probe in [False, True] if t else [False]:
            values = flips(value, part, t) if probe else F.array(value)
            keys.append(points.df.select(F.lit(2 * k + (t > 0)).alias("part"), F.explode(values).alias("value"), "point",
                                         F.lit(probe).alias("probe")))
    all_keys = keys[0]
    for more in keys[1:]:
        all_keys = all_keys.union(more)
    # Beyond this size, the pairs of a value outnumber the numbers between its members.
    between = ball(BITS, bits_apart // 2)
    met = materialize(all_keys.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    members = materialize(all_keys.join(met, ["part", "value"]))
    few = members.where(F.col("n") <= 2 * between)
    # Odd parts are searched by probes around one of the two; in the others both have the value itself.
    one = few.where("NOT probe").select("part", "value", F.col("point").alias("a"))
    other = few.where("probe OR part % 2 = 0").select("part", "value", F.col("point").alias("b"))
    pairs = one.join(other, ["part", "value"]).where(
        (F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits_apart)).select("a", "b")
    crowded = members.where(F.col("n") > 2 * between).select("point").distinct()
    middles = crowded.select("point", F.explode(flips(F.col("point"), range(BITS), bits_apart // 2)).alias("middle"))
    groups = middles.groupBy("middle").agg(F.collect_list("point").alias("near")).where(F.size("near") > 1)
    stars = groups.select(F.explode("near").alias("a"), F.array_min("near").alias("b")).where("a > b")
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS,
                    bits_apart: int = BITS_APART) -> DataFrame:
    """One row per document row: doc_id, fingerprint, component_id.

    Texts without words, null ones included, have the fingerprint 0, which is
    linked like any other; texts with fewer words than a shingle are one shingle.
    Repeated rows get the same result each. ``component_id`` is the smallest id
    that is connected with the row; null ids are passed over and get one
    too, or null if no row of their component has an id. No other column is
    read, so extra columns never clash. A table without rows gives none.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    prints = materialize(map_texts(rows, lambda texts: [fingerprints(texts, size).view(np.int64)], "point long", ["doc_id"]))
    points = materialize(prints.groupBy("point").agg(F.min("doc_id").alias("first")))
    roots = materialize(connected_components(near_points(points, bits_apart)))
    rooted = points.join(roots.withColumnRenamed("node", "point"), "point", "left").withColumn("root", F.coalesce("root", "point"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    # Stored, so that the join deals out both sides anew and can split the rows of a very common fingerprint.
    classes = materialize(rooted.join(least, "root").select("point", "component_id"))
    return prints.join(classes, "point").select(
        "doc_id", F.lower(F.lpad(F.hex("point"), 16, "0")).alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash near duplicates of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
