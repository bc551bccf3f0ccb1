"""Packing documents into training sequences of a fixed number of tokens.

Documents are cut into pieces only where they are longer than a sequence. The
pieces are dealt by hash into groups of some thousands, and each group is packed
by best-fit decreasing: the longest piece first, each into the open sequence with
the least room that still holds it. A group leaves about one sequence part
empty, so more groups cost next to nothing.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.llm.text_arrays import text_slices
from basketminer.llm.text_rows import map_batches, wider_schema
from basketminer.llm.token_ids import word_encoder
from basketminer.runtime import materialize_sized
from basketminer.sources.tables import read_table

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 10_000
END_OF_DOCUMENT = 0


class RoomTree:
    """Open sequences by their free room, in a segment tree over the possible amounts of room."""

    def __init__(self, most: int) -> None:
        self.leaves = 1 << most.bit_length()
        self.open = [0] * (2 * self.leaves)  # open sequences below each node
        self.sequences: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.sequences[room].append(sequence)
        self._count(room, 1)

    def take_tightest(self, needed: int) -> tuple[int, int] | None:
        """Removes the sequence with the least room of at least ``needed``; gives its room and number."""
        node = needed + self.leaves
        if not self.open[node]:
            # Up to the first ancestor with something to the right, then down its leftmost open path.
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.sequences[room].pop()

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += change
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of every piece and its offset there; no length may exceed the capacity."""
    tree = RoomTree(capacity)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        room, number = tree.take_tightest(length) or (capacity, opened)
        opened += number == opened
        sequence[k], offset[k] = number, capacity - room
        if room > length:
            tree.add(room - length, number)
    return sequence, offset


_PIECE = "piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, vocabulary: str, kept: list[str], text_col: str = "text",
                 capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """One row per piece: the ``kept`` columns, piece, start, length, ids_crc32, and the token ids if asked for.

    ``vocabulary`` is the text of a tokenizers file. A document is its text's ids and a closing 0; null is the empty text.
    """
    schema = wider_schema(docs, kept, _PIECE + ", ids array<int>" * with_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            for first, last, texts in text_slices(batch.column(len(kept))):
                ids, bounds = encoder.encode(texts)
                ids = np.insert(ids, bounds[1:], END_OF_DOCUMENT).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                size = np.diff(bounds)
                pieces = -(-size // capacity)
                row = np.repeat(np.arange(len(size)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(size[row] - start, capacity)
                at = bounds[row] + start
                sums = [zlib.crc32(ids[a : a + n]) for a, n in zip(at.tolist(), length.tolist())]
                columns = [*(batch.column(k).slice(first, last - first).take(pa.array(row)) for k in range(len(kept))),
                           pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(at, bounds[-1]), pa.int32()),
                                                            pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return map_batches(docs.select(*kept, F.col(text_col).alias("_text")), run, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """The pieces with their ``sequence_id`` and gapless ``offset`` in it.

    Pieces are written once to the session's checkpoint folder, as they are
    counted before they are dealt into groups.
    """
    stored = materialize_sized(pieces)
    groups = max(1, round(stored.rows / group_pieces))
    schema = wider_schema(pieces, pieces.columns, "sequence_id long, offset long")

    def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        sequence, offset = best_fit_decreasing(rows["length"].to_numpy(), capacity)
        rows = rows.drop_columns(["_group"])
        return rows.append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 32))).append_column("offset", pa.array(offset))

    dealt = stored.df.withColumn("_group", F.pmod(F.xxhash64("ids_crc32", "start", "length", *_simple(pieces)), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(pack, schema)


def _simple(pieces: DataFrame) -> list[str]:
    """Columns besides the piece's own that tell equal pieces apart when they are dealt out."""
    return [f.name for f in pieces.schema if f.dataType.typeName() in ("long", "integer", "string") and f.name != "piece"]


def read_vocabulary(path: str | None = None) -> str:
    """The text of a tokenizers file; by default the lower-case word vocabulary in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def pack_documents(docs: DataFrame, kept: list[str], text_col: str = "text", vocabulary_path: str | None = None,
                   capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """All documents as pieces placed in sequences; empty and null texts are a lone closing token."""
    return pack_pieces(token_pieces(docs, read_vocabulary(vocabulary_path), kept, text_col, capacity, with_ids), capacity)


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id, offset for the whole ``documents`` table."""
    return pack_documents(read_table(spark, tables_dir, "documents"), ["doc_id"])
