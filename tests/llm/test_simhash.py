"""SimHash fingerprints and links, compared with all pairs of invented texts and numbers."""

import random
import re

import numpy as np
import pytest
import xxhash

from basketminer.llm import simhash

LONG = " ".join(f"w{k}" for k in range(300))
# Invented texts: near copies, short, empty, null and non-ASCII ones, and a very long one.
TEXTS = [LONG, LONG.upper(), LONG + " x", "", None, " \n", "one", "One ", "two words", "ñandú\x0bĳ 漢字 <|x|>", "far " * 300_000, "a b c"]


def fingerprint(text):
    found = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    grams = [b" ".join(found[k : k + 3]) for k in range(max(1, len(found) - 2))] if found else []
    ones = [sum(xxhash.xxh64_intdigest(g, 42) >> b & 1 for g in grams) for b in range(64)]
    return sum(1 << b for b in range(64) if 2 * ones[b] > len(grams))


def components(points, apart):
    root = {p: p for p in points}
    values = np.array(sorted(points), np.uint64)
    changed = True
    while changed:
        changed = False
        for p in root:
            least = min(root[int(q)] for q in values[np.bitwise_count(values ^ np.uint64(p)) <= apart])
            changed |= least < root[p]
            root[p] = min(root[p], least)
    return root


def test_near_duplicates_against_all_pairs(spark):
    rows = [*enumerate(TEXTS), (None, LONG), (None, "no id"), (3, "one")]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, point string").repartition(3)
    marks = [fingerprint(t) if t is None or len(t) < 10**6 else fingerprint(" ".join(["far"] * 3)) for _, t in rows]
    root = components(set(marks), 2)
    least = {r: min((i for (i, _), m in zip(rows, marks) if root[m] == r and i is not None), default=None) for r in root.values()}
    expected = sorted((str(i), f"{m:016x}", str(least[root[m]])) for (i, _), m in zip(rows, marks))
    found = simhash.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in found) == expected
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [64, 12])
def test_links_connect_all_near_numbers(spark, spread):
    # Crowds around three numbers, larger than what is compared pair by pair; all bits or only a few of them vary.
    draw = random.Random(spread)
    points = {draw.getrandbits(64) for _ in range(300)}
    for centre in [draw.getrandbits(64) for _ in range(3)]:
        points |= {centre ^ sum({1 << draw.randrange(spread) for _ in range(draw.randrange(6))}) for _ in range(400)}
    signed = [int(np.uint64(p).astype(np.int64)) for p in points]
    links = simhash.near_points(spark.createDataFrame([(p,) for p in signed], "point long")).collect()
    unsigned = lambda v: v % (1 << 64)
    assert all((unsigned(a) ^ unsigned(b)).bit_count() <= 2 for a, b in links)
    root = components(points, 2)
    joined = {p: p for p in points}

    def find(p):
        while joined[p] != p:
            p = joined[p]
        return p

    for a, b in links:
        joined[find(unsigned(a))] = find(unsigned(b))
    assert len({find(p) for p in points}) == len(set(root.values()))


def test_thresholds_are_exact_and_unequal_where_bits_are_not_alike():
    draw = np.random.default_rng(1)
    values = draw.integers(0, 2**63, 5000, dtype=np.uint64) & np.uint64(0xFFFFFFFFFF)  # 24 bits never vary
    bits = simhash.bits_of(values).astype(float)
    plan = simhash.plan_parts(bits.T @ bits, 10**8, 2)
    assert len({t for _, t in plan}) > 1 or len(plan) < 3
    assert simhash.allocate([[1, 9, 9], [1, 2, 9], [50, 60, 70]], 0) == (3, [0, 1, -1])
