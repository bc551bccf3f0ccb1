"""Conversation repair and the tree of shared beginnings, compared with plain searches on invented turns."""

import hashlib
import random
from collections import Counter, defaultdict
from functools import lru_cache

import pytest

from basketminer.llm import conversation_repair as repair
from basketminer.llm.prefix_tree import prefix_tree
from basketminer.llm.tree_totals import subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}


def cheapest(codes):
    """(cost, edits) by trying all edits from the last turn back."""
    @lru_cache(None)
    def best(done, state, inserted):
        found = [(0, "")] if done == len(codes) and state in (0, 3) else []
        for role, after in NEXT[state].items():
            options = [(3, "I", done, inserted + 1)] if role != "s" and inserted < 2 else []
            if done < len(codes) and codes[done][1] in "t-":
                extra = 3 * (codes[done][1] == "t")
                options += [(extra, "K", done + 1, 0)] if codes[done][0] == role else []
                options += [(extra + 3, "R", done + 1, 0)] if role != "s" else []
            for cost, edit, then, new in options:
                rest = best(then, after, new)
                found.append((cost + rest[0], edit + rest[1]))
        if done < len(codes):
            rest = best(done + 1, state, 0)
            found.append((4 + rest[0], "D" + rest[1]))
        return min(found, default=(10**9, ""))
    return best(0, 0, 0)


@pytest.mark.parametrize("block", [1, 3, 256])
def test_cheapest_edits(monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    draw = random.Random(block)
    for _ in range(400):
        codes = [draw.choice("suaua-") + draw.choice("-----tbd") for _ in range(draw.randrange(12))]
        assert repair.examine(iter([(None, c) for c in codes]))[5:] == cheapest(tuple(codes)), codes


# Invented turns: one conversation in order, one damaged, one with nulls, one without a number, one with tied turns.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),
    (2, 0, "assistant", "Hi."), (2, 3, "user", "Why"), (2, 3, "user", "Why"), (2, 5, "tool", "x." * 50_000),
    (3, None, None, None), (3, 1, "user", " \n"), (None, 7, "user", "Lost."), (4, 1, "user", "b."), (4, 1, "user", "a."),
]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(*t, "extra") for t in TURNS], SCHEMA).repartition(3)


def test_repairs_of_odd_conversations(spark, turns):
    ids = spark.createDataFrame([(1,), (1,), (9,), (None,)], "conv_id long")
    found = {r.conv_id: r for r in repair.repair_digests(turns, ids).collect()}
    assert set(found) == {1, 2, 3, 4, 9, None} and len(found) == 6
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert tuple(found[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hello?", "assistant:Hello!"))
    assert (found[2].gaps, found[2].duplicate, found[2].truncated, found[2].illegal) == (3, 1, 1, 2)
    assert (found[3].blank, found[3].audit, found[3].repaired_sha256) == (2, "DD", digest())
    assert (found[9].cost, found[9].audit, found[9].repaired_sha256) == (0, "", digest())
    left = repair.repaired_turns(turns, repair.find_repairs(turns)).where("conv_id = 2").orderBy("place").collect()
    assert "".join(r.edit for r in left) == found[2].audit.replace("D", "")
    assert digest(*(f"{r.role}:{r.text}" for r in left)) == found[2].repaired_sha256
    assert repair.repair_digests(turns.limit(0)).count() == 0


def test_every_conversation_is_examined_once_in_many_partitions(spark):
    rows = [(c, t, "ua"[t % 2], f"{c} {t}.", "") for c in range(300) for t in range(c % 7)]
    many = spark.createDataFrame(rows, SCHEMA).repartition(9)
    found = repair.repair_digests(many, spark.range(300).withColumnRenamed("id", "conv_id")).collect()
    assert sorted(r.conv_id for r in found) == list(range(300))


def test_prefix_tree_of_odd_conversations(spark, turns):
    ids = spark.createDataFrame([(9,), (9,), (None,)], "conv_id long")
    copies = spark.createDataFrame([(c, t, r, x, "") for c in (7, 8) for i, t, r, x in TURNS if i == 1], SCHEMA)
    found = prefix_tree(turns.union(copies), ids).collect()
    depths = Counter(r.depth for r in found)
    assert depths == {0: 1, 1: 4, 2: 4, 3: 2, 4: 1}
    root = next(r for r in found if r.depth == 0)
    assert (root.conv_id, root.n_convs, root.n_leaves, root.parent_conv_id) == (1, 7, 4, None)
    assert root.saved_tokens == 2 * sum(len(x) for i, _, _, x in TURNS if i == 1)
    assert root.ends_sha256 == hashlib.sha256(b"9").hexdigest()
    shared = next(r for r in found if r.depth == 3 and r.conv_id == 1)
    assert (shared.n_convs, shared.ends_sha256) == (3, hashlib.sha256(b"1,7,8").hexdigest())
    assert prefix_tree(turns.limit(0)).count() == 0


@pytest.mark.parametrize("shape", ["chain", "star", "random", "broom"])
def test_subtree_totals(spark, shape):
    draw = random.Random(1)
    parent = {"chain": lambda k: k - 1, "star": lambda k: 0, "random": lambda k: draw.randrange(k), "broom": lambda k: min(k - 1, 25)}[shape]
    up = {k: parent(k) if k else None for k in range(60)}
    depth, children, total = {0: 0}, Counter(up.values()), defaultdict(int)
    for k in range(1, 60):
        depth[k] = depth[up[k]] + 1
    for k in reversed(range(60)):
        total[k] += k * k
        total[up[k]] += total[k]
    rows = [(k, up[k], depth[k], children[k], k * k) for k in up]
    tree = spark.createDataFrame(rows, "node long, up long, depth long, n long, v long")
    assert {r.node: r.v for r in subtree_totals(tree, ["v"]).collect()} == {k: total[k] for k in up}
