"""Words of many texts at once: numpy arrays over the bytes of an Arrow column.

A Python loop over words costs about a microsecond a word. Here a slice of a
column (some megabytes of text) is cut into words and hashed with a few array
operations, so a task handles tens of megabytes a second with memory bounded
by the slice, or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
SLICE_TEXTS = 1 << 16

_BYTES = np.arange(256, dtype=np.uint8)
# A-Z to a-z, every other byte as it is.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
AS_IS = _BYTES
# Bytes of words split at white space: all but U+0020 and U+0009 to U+000D.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
# Bytes of words of letters and digits, after lower-casing; all non-ASCII characters count as letters.
LETTERS = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

_RANDOM = np.random.default_rng(20250101)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_VALUES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


@dataclass(frozen=True)
class Texts:
    """The bytes of consecutive texts; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass(frozen=True)
class Words:
    """Words in order; those of text i are bounds[i] to bounds[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """The column's texts in slices, as (first row, row after the last, texts); null is the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64, n + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1
        last = min(max(last, first + 1), first + SLICE_TEXTS, n)
        part = offsets[first : last + 1]
        yield first, last, Texts(raw[part[0] : part[-1]], part - part[0])
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the base and of its inverse modulo 2**64; kept by the worker."""
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = tuple(tables)
    return _powers


def spans(texts: Texts, low: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of word bytes that stay inside one text."""
    inside = np.zeros(len(low) + 2, bool)
    inside[1:-1] = is_word[low]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    seams = texts.offsets[1:-1]
    seams = seams[(seams > 0) & (seams < len(low))]
    joined = seams[inside[seams] & inside[seams + 1]]
    starts[joined] = True
    ends[joined] = True
    return np.flatnonzero(starts), np.flatnonzero(ends)


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the sequences values[start:end], from one running sum over all values."""
    power, inverse = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def span_hashes(low: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans."""
    return range_hashes(_BYTE_VALUES[low], start, end)


def without_each(hashes: np.ndarray) -> np.ndarray:
    """Hashes of the sequence without its first item, without its second, and so on; last, of the whole."""
    n = len(hashes)
    power, inverse = _power_tables(n + 1)
    total = np.append(np.uint64(0), np.cumsum(hashes * power[:n], dtype=np.uint64))
    shorter = total[:-1] + (total[-1] - total[1:]) * inverse[1]
    return mix(np.append(shorter, total[-1]) + np.append(np.full(n, n - 1), n).astype(np.uint64))


def words(texts: Texts, is_word: np.ndarray, case: np.ndarray = LOWER) -> Words:
    """All words of the texts, by default after lower-casing A-Z."""
    low = case[texts.data]
    start, end = spans(texts, low, is_word)
    return Words(start, end, span_hashes(low, start, end), np.searchsorted(start, texts.offsets))


def run_hashes(hashes: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the runs of ``length`` (at most 64) items that begin at ``first``."""
    out = np.full(len(first), length, np.uint64)
    for k in range(length):
        out += hashes[first + k] * _PLACE_VALUES[k]
    return mix(out)


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words of each text, sorted, with the bounds of each text.

    A text of fewer words, but not none, has its whole word sequence as its only shingle.
    """
    counts = np.diff(w.bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - np.repeat(w.bounds[:-1], counts)
    full = np.flatnonzero(place + size <= counts[text]) if len(text) else np.zeros(0, np.int64)
    found, owner = [run_hashes(w.hash, full, size)], [text[full]]
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        found.append(run_hashes(w.hash, w.bounds[short], length))
        owner.append(short)
    return distinct(np.concatenate(found), np.concatenate(owner), len(counts))


def distinct(values: np.ndarray, owner: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray]:
    """Each owner's distinct values in ascending order, with the owners' bounds; at most 65,536 owners."""
    order = np.argsort(values)
    order = order[np.argsort(owner[order].astype(np.uint16), kind="stable")]
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[new], owner[new]
    return values, np.searchsorted(owner, np.arange(owners + 1))
