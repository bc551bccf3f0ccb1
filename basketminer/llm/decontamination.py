"""Finding benchmark passages in documents.

Every run of ten consecutive words of a benchmark item is a window. A window
occurs in a document only if all its short shingles do, so one of them is enough
to look for: the one that is rarest in the documents. Where it occurs, its place
in the window fixes where the window would have to begin and end; if the
document is long enough there, all words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.llm.text_arrays import LETTERS, Texts, Words, run_hashes, text_slices, words
from basketminer.llm.text_rows import map_batches, wider_schema
from basketminer.sources.tables import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Windows that tasks hold at once, about 100 bytes each; a larger benchmark is searched in blocks.
BLOCK_WINDOWS = 500_000


@dataclass(frozen=True)
class WindowIndex:
    """The windows of a block of benchmark items, grouped by the shingle that is looked for.

    words: one row of word hashes per window, zero-filled; length: its words;
    item: its item's place in ``ids``; size, shingle, place: the length, hash
    and offset of its looked-for shingle. Rows are ordered by (size, shingle).
    """

    ids: list[str]
    words: np.ndarray
    length: np.ndarray
    item: np.ndarray
    size: np.ndarray
    shingle: np.ndarray
    place: np.ndarray

    def choose_rarest(self, count: dict[tuple[int, int], int]) -> WindowIndex:
        """The same windows, each looked for by its shingle with the lowest count."""
        shingle, place, least = self.shingle.copy(), self.place.copy(), np.full(len(self.length), np.inf)
        for offset in range(WINDOW_WORDS):
            rows = np.flatnonzero(offset + self.size <= self.length)
            for size in np.unique(self.size[rows]):
                own = rows[self.size[rows] == size]
                hashes = run_hashes(self.words[own].ravel(), np.arange(len(own)) * WINDOW_WORDS + offset, int(size))
                seen = np.array([count.get((int(size), int(h)), 0) for h in hashes], float)
                better = seen < least[own]
                least[own[better]], shingle[own[better]], place[own[better]] = seen[better], hashes[better], offset
        order = np.lexsort((shingle, self.size))
        return replace(self, words=self.words[order], length=self.length[order], item=self.item[order],
                       size=self.size[order], shingle=shingle[order], place=place[order])


def index_windows(items: list[tuple[str, str]]) -> WindowIndex:
    """All windows of (item id, text) pairs; an item of fewer words, but not none, is one window."""
    ids = sorted({i for i, _ in items})
    number = {i: k for k, i in enumerate(ids)}
    rows, lengths, owners = [], [], []
    for first, last, texts in text_slices(pa.array([t for _, t in items], pa.string())):
        found = words(texts, LETTERS)
        for k in range(last - first):
            own = found.hash[found.bounds[k] : found.bounds[k + 1]]
            for start in range(max(1, len(own) - WINDOW_WORDS + 1) if len(own) else 0):
                window = own[start : start + WINDOW_WORDS]
                rows.append(np.pad(window, (0, WINDOW_WORDS - len(window))))
                lengths.append(len(window))
                owners.append(number[items[first + k][0]])
    length = np.array(lengths, np.int64)
    table = np.array(rows, np.uint64).reshape(-1, WINDOW_WORDS)
    none = np.zeros(len(length), np.int64)
    return WindowIndex(ids, table, length, np.array(owners, np.int64), np.minimum(length, SHINGLE_WORDS),
                       none.astype(np.uint64), none)


def _find(found: Words, size: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``size`` words are a wanted (sorted) shingle, and its number."""
    n = len(found.hash) - size + 1
    if n <= 0 or not len(wanted):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = run_hashes(found.hash, np.arange(n), size)
    short = np.zeros(1 << 20, bool)  # most places fail here, at a lookup each
    short[wanted >> np.uint64(44)] = True
    place = np.flatnonzero(short[hashes >> np.uint64(44)])
    number = np.minimum(np.searchsorted(wanted, hashes[place]), len(wanted) - 1)
    same = wanted[number] == hashes[place]
    return place[same], number[same]


def occurrences(found: Words, index: WindowIndex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and window of every occurrence of a window."""
    out = []
    text = found.texts()
    for size in np.unique(index.size):
        rows = np.flatnonzero(index.size == size)
        wanted, first = np.unique(index.shingle[rows], return_index=True)
        many = np.diff(np.append(first, len(rows)))
        place, number = _find(found, int(size), wanted)
        # Each place with every window that is looked for by its shingle.
        times = many[number]
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        window = rows[np.repeat(first[number], times) + within]
        place = np.repeat(place, times)
        start = place - index.place[window]
        fits = start >= found.bounds[text[place]]
        fits &= start + index.length[window] <= found.bounds[text[place] + 1]
        start, window = start[fits], window[fits]
        for k in range(WINDOW_WORDS):
            same = k >= index.length[window]
            same[~same] = found.hash[start[~same] + k] == index.words[window[~same], k]
            start, window = start[same], window[same]
        out.append((text[start], start, window))
    return tuple(np.concatenate(part) for part in zip(*out)) if out else (np.zeros(0, np.int64),) * 3


def count_shingles(docs: DataFrame, index: WindowIndex, text_col: str = "text") -> dict[tuple[int, int], int]:
    """How often each shingle of the windows occurs in all documents; no more entries than the windows have."""
    wanted = {}
    for size in np.unique(index.size):
        rows = np.flatnonzero(index.size == size)
        hashes = []
        for offset in range(WINDOW_WORDS):
            own = rows[offset + size <= index.length[rows]]
            hashes.append(run_hashes(index.words[own].ravel(), np.arange(len(own)) * WINDOW_WORDS + offset, int(size)))
        wanted[int(size)] = np.unique(np.concatenate(hashes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {size: np.zeros(len(w), np.int64) for size, w in wanted.items()}
        for batch in batches:
            for _, _, texts in text_slices(batch.column(0)):
                found = words(texts, LETTERS)
                for size, w in wanted.items():
                    counts[size] += np.bincount(_find(found, size, w)[1], minlength=len(w))
        for size, n in counts.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(seen), size)), pa.array(seen), pa.array(n[seen])], ["size", "number", "n"])

    counted = map_batches(docs.select(text_col), run, "size long, number long, n long")
    rows = counted.groupBy("size", "number").agg(F.sum("n").alias("n")).toArrow().to_pylist()
    return {(r["size"], int(wanted[r["size"]][r["number"]])): r["n"] for r in rows}


def _merged(spans: np.ndarray) -> np.ndarray:
    """Spans (start, end) as ordered spans that do not touch."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.ones(len(spans), bool)
    new[1:] = spans[1:, 0] > reach[:-1]
    first = np.flatnonzero(new)
    return np.stack([spans[first, 0], reach[np.append(first[1:], len(spans)) - 1]], 1)


_FOUND = "n_words long, hit_spans array<long>, items array<string>"


def mark_windows(docs: DataFrame, index: WindowIndex, kept: list[str], text_col: str, add: bool = False) -> DataFrame:
    """The ``kept`` columns with n_words, hit_spans (word numbers: start, end, start, ...) and items of every row.

    With ``add``, ``docs`` has spans and items from another block, which are added to.
    """
    before = ["hit_spans", "items"] if add else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in text_slices(batch.column(len(kept))):
                found = words(texts, LETTERS)
                text, start, window = occurrences(found, index)
                spans, items = [[] for _ in range(len(texts))], [[] for _ in range(len(texts))]
                if before:
                    spans, items = (batch.column(len(kept) + 1 + k).slice(first, last - first).to_pylist() for k in (0, 1))
                order = np.argsort(text, kind="stable")
                for own in np.split(order, np.flatnonzero(np.diff(text[order])) + 1) if len(order) else []:
                    t = int(text[own[0]])
                    begin = start[own] - found.bounds[t]
                    new = np.stack([begin, begin + index.length[window[own]]], 1)
                    spans[t] = _merged(np.vstack([np.array(spans[t], np.int64).reshape(-1, 2), new])).ravel().tolist()
                    items[t] = sorted({*items[t], *(index.ids[k] for k in np.unique(index.item[window[own]]))})
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(first, last - first) for k in range(len(kept))),
                     pa.array(np.diff(found.bounds), pa.int64()), pa.array(spans, pa.list_(pa.int64())),
                     pa.array(items, pa.list_(pa.string()))], [*kept, "n_words", "hit_spans", "items"])

    return map_batches(docs.select(*kept, F.col(text_col).alias("_text"), *before), run, wider_schema(docs, kept, _FOUND))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, kept: list[str], text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text",
                            block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """The ``kept`` columns of every row with n_words, hit_spans and items (ids of items with occurring windows).

    Words are runs of letters and digits after lower-casing A-Z. Null and empty
    texts have no words; items without words are never found; a null item id is
    the string ``null``. Repeated rows are treated alike.
    """
    item_words = F.size(F.split(F.col(item_text_col), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    rows = benchmark.dropna(subset=[item_text_col]).select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("null")).alias("id"), F.col(item_text_col).alias("text"))
    total = benchmark.agg(F.sum(F.greatest(item_words - WINDOW_WORDS + 1, F.lit(1)))).first()[0] or 0
    blocks = max(1, -(-total // block_windows))
    out, columns = docs, kept
    for k in range(blocks):
        own = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k)
        index = index_windows([tuple(r) for r in own.collect()])
        index = index.choose_rarest(count_shingles(docs, index, text_col))
        columns = kept if k == blocks - 1 or text_col in kept else [*kept, text_col]
        out = mark_windows(out, index, columns, text_col, add=k > 0)
    return out


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table.

    Returns doc_id, n_words, n_hit (words inside a found window), n_items, items_sha256 (of the found items' ids,
    sorted as strings and joined by commas) and contaminated.
    """
    found = find_benchmark_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), ["doc_id"])
    # Of start, end, start, end, ... this leaves the ends' sum less the starts' sum.
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, x: x - total)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"))
