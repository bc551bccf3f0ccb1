"""Repair of the turn structure of conversations, at the least cost.

A repaired conversation is empty or has an optional system turn and then pairs of a
user and an assistant turn. Roles are told by their first letter. Every turn is kept
(K), gets the role user or assistant (R) or is deleted (D), and empty turns of these
two roles can be inserted (I). Turns without text and repeated ones must go.

The cheapest repair is the lightest derivation in a hypergraph. An item says that so
many turns are edited and what role came last; a deduction joins an item with the next
turn's edit, or with an inserted turn, to a further item. The agenda hands out items by
(cost, edits so far). A deduction never makes that smaller, so the first time that an
item comes up is its lightest derivation, and the search ends with the goal item.

Texts are moved once. The search sees one small code a turn; its edits are then
applied to the sorted turns as they stream by. Long conversations are searched in
blocks, of which only the lightest derivation of each last role is carried on, so
memory doesn't grow with their texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketminer.llm.text_rows import map_batches
from basketminer.runtime import materialize

CHANGE_ROLE, DELETE, INSERT, KEEP_TRUNCATED = 3, 4, 3, 3
BLOCK = 256
WHITE = " \t\n\v\f\r"

# What may follow the last role: nothing yet, s(ystem), u(ser) or a(ssistant).
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
LEGAL = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}

FOUND = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"

Derivation = tuple[int, str, str]
START: tuple[Derivation, ...] = ((0, "", ""),)


def lightest(turns: Sequence[str], before: Iterable[Derivation], last: bool) -> list[Derivation]:
    """Lightest derivations (cost, edits, last role) after a block of turns, given those before it.

    A turn is its role's first letter and its fault: ``b``, ``d``, ``t`` or ``-``. For the
    last block this is the goal alone; else that of every last role, without
    insertions at the end, which the next block can make.
    """
    before = sorted(before, key=lambda d: d[1])
    # None of these edits begins another's, as all end with the same turn's edit; so their rank stands for them.
    agenda = [(cost, chr(rank), 0, role) for rank, (cost, _, role) in enumerate(before)]
    agenda.sort()
    final, ends = set(), []
    while agenda:
        cost, edits, done, role = heappop(agenda)
        if (done, role) in final:
            continue
        final.add((done, role))
        if done == len(turns):
            if last and role in COMPLETE:
                return [(cost, before[ord(edits[0])][1] + edits[1:], role)]
            if not last:
                ends.append((cost, before[ord(edits[0])][1] + edits[1:], role))
                continue
        for new in FOLLOWS[role]:
            if new in ROLES and (done, new) not in final:
                heappush(agenda, (cost + INSERT, edits + "I", done, new))
        if done == len(turns):
            continue
        initial, fault = turns[done]
        heappush(agenda, (cost + DELETE, edits + "D", done + 1, role))
        if fault in "bd":
            continue
        kept = cost + (KEEP_TRUNCATED if fault == "t" else 0)
        for new in FOLLOWS[role]:
            if new == initial:
                heappush(agenda, (kept, edits + "K", done + 1, new))
            elif new in ROLES:
                heappush(agenda, (kept + CHANGE_ROLE, edits + "R", done + 1, new))
    return ends


@lru_cache(maxsize=1 << 14)
def _short_repair(turns: tuple[str, ...]) -> Derivation:
    return lightest(turns, START, True)[0]


def examine(turns: Iterator[tuple[int | None, str]]) -> tuple[int, int, int, int, int, int, str]:
    """Gaps, faults, cost and edits of one conversation, from its turn numbers and codes in order."""
    faults, illegal, role_before = dict.fromkeys("bdt-", 0), 0, None
    least = most = None
    numbers = 0
    derivations: Iterable[Derivation] = START
    block, first = list(islice(turns, BLOCK)), True
    while True:
        following = list(islice(turns, BLOCK))
        for number, (initial, fault) in block:
            faults[fault] += 1
            illegal += role_before is not None and role_before + initial not in LEGAL
            role_before = initial
            if number is not None and number != most:
                least, most, numbers = number if least is None else least, number, numbers + 1
        codes = tuple(code for _, code in block)
        if first and not following:
            derivations = [_short_repair(codes)]
        else:
            derivations = lightest(codes, derivations, not following)
        if not following:
            break
        block, first = following, False
    cost, edits, _ = next(iter(derivations))
    gaps = most - least + 1 - numbers if numbers else 0
    return gaps, faults["b"], faults["d"], faults["t"], illegal, cost, edits


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 256) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, most)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def _in_order(turns: DataFrame) -> DataFrame:
    """Conversation, turn, role, text and the text's digest; null roles and texts are empty."""
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))


def _order(*more: str) -> list[Column]:
    return [F.col("conv_id"), *map(F.col, more), F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def find_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit.

    ``turns`` has conv_id, turn, role and text; turns are taken by number, null
    first, equal numbers by role and the text's digest. ``conversations``
    (conv_id) adds conversations that have no turns. ``gaps`` counts the missing
    numbers, ``illegal`` neighbours whose roles can't follow each other. Each
    turn's first fault counts: no text, role and text as an earlier turn, no
    full stop, question or exclamation mark at the end. ``audit`` has the edits
    in order; of equally cheap ones, the first by ASCII. Turns without a
    conv_id are one conversation. Other columns are not read.
    """
    said = F.rtrim("text", F.lit(WHITE))
    initial = F.left("role", F.lit(1))
    rows = _in_order(turns).select(
        "conv_id", "turn", "role", "digest", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
        F.when(said == "", "b").when(F.right(said, F.lit(1)).isin(".", "!", "?"), "-").otherwise("t").alias("fault"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id").distinct().select("conv_id", *(
            F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns[1:])))
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    fault = F.when((F.col("fault") != "b") & (F.row_number().over(copies) > 1), "d").otherwise(F.col("fault"))
    coded = rows.repartition("conv_id").withColumn("code", F.concat("initial", fault))
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(FOUND).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), key=lambda row: row[0])
        return _batches(((conv, *examine((turn, code) for _, turn, code in rows if code)) for conv, rows in groups), arrow)

    return map_batches(coded.sortWithinPartitions(*_order()).select("conv_id", "turn", "code"), run, schema)


def apply_edits(edits: str, turns: Iterator[tuple]) -> Iterator[tuple[str, int | None, str, str]]:
    """The repaired conversation as (edit, turn, role, text), from its turns (turn, role, text) in order."""
    last = ""
    for edit in edits:
        if edit == "I":
            turn, role, text = None, "", ""
        else:
            turn, role, text = next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = next(ROLES[new] for new in FOLLOWS[last] if new in ROLES)
        last = role[0]
        yield edit, turn, role, text


def _repaired(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Every conversation's repair, followed by its turns in order."""
    found = [f.name for f in StructType.fromDDL(FOUND).fields]
    heads = repairs.select("conv_id", F.struct(*found).alias("found"), F.lit(None).cast("long").alias("turn"),
                           F.lit("").alias("role"), F.lit("").alias("text"), F.lit(None).cast("binary").alias("digest"))
    rows = _in_order(turns).select("conv_id", F.lit(None).cast(heads.schema["found"].dataType).alias("found"),
                                   "turn", "role", "text", "digest")
    both = heads.union(rows).withColumn("is_turn", F.col("found").isNull())
    return both.repartition("conv_id").sortWithinPartitions(*_order("is_turn")).select("conv_id", "found", "turn", "role", "text")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation's id, repair and repaired turns, which are to be read before the next conversation's."""
    for conv, rows in groupby(_rows(batches), key=lambda row: row[0]):
        found = next(rows)[1]
        yield conv, found, apply_edits(found["audit"], (row[2:] for row in rows))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns that remain after the repairs found for them: conv_id, place (from 0), edit, turn, role, text."""
    schema = StructType([turns.schema["conv_id"],
                         *StructType.fromDDL("place long, edit string, turn long, role string, text string").fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((conv, place, *turn) for conv, _, left in _conversations(batches) for place, turn in enumerate(left)), arrow)

    return map_batches(_repaired(turns, repairs), run, schema)


def repair_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The repairs of all conversations, with ``repaired_sha256``: the digest of the repaired ``role:text`` lines."""
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(f"{FOUND}, repaired_sha256 string").fields])
    arrow = to_arrow_schema(schema)

    def digest(left: Iterator[tuple]) -> str:
        total = sha256()
        for place, (_, _, role, text) in enumerate(left):
            total.update((("\n" if place else "") + f"{role}:{text}").encode())
        return total.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((conv, *found.values(), digest(left)) for conv, found, left in _conversations(batches)), arrow)

    return map_batches(_repaired(turns, materialize(find_repairs(turns, conversations))), run, schema)
