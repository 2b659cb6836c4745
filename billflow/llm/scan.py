"""Vectorised scanning of UTF-8 text columns inside Arrow tasks.

A batch of texts is one byte buffer plus row offsets, so words of thousands of
documents are found and hashed with a few array operations and no Python loop per
word. Buffers are cut into slices of whole texts to keep memory bounded; only a
single text longer than a slice gets a slice of its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LIBRARY = ctypes.CDLL(None)

SLICE_BYTES = 1 << 19
#: Bytes of a batch that a task works on at once.
PORTION_BYTES = 4 << 20

_SEED = np.random.Generator(np.random.PCG64(20240229))
BYTE_VALUE = _SEED.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}

#: Folds A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SAME = np.arange(256, dtype=np.uint8)

#: Bytes of words that end at a space, tab, line break, vertical tab or form feed.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words made of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Texts(NamedTuple):
    """Rows ``first`` to ``first + len(offsets) - 1`` of a batch: their bytes and row offsets."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes; null reads as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def portions(batches: Iterator[pa.RecordBatch], limit: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of about ``limit`` bytes, so that results of a large batch don't pile up.

    Memory that Arrow and the C library keep for reuse is given back at the end: the process idles while later stages run.
    """
    for batch in batches:
        rows = max(1, len(batch) * limit // max(1, batch.nbytes))
        for begin in range(0, len(batch), rows):
            yield batch.slice(begin, rows)
    batch = None
    pa.default_memory_pool().release_unused()
    if hasattr(_LIBRARY, "malloc_trim"):  # only some C libraries keep so much that they offer this
        _LIBRARY.malloc_trim(0)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power 0 to n - 1, modulo 2**64."""
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
        _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of a well-known 64-bit hash)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:end]``; equal ranges hash alike wherever they lie."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """Words of a slice in text order: hash, byte range, and the first word of each row (plus the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def words(texts: Texts, letters: np.ndarray = SPACED, fold: np.ndarray = SAME) -> Words:
    """Find the maximal runs of ``letters`` after mapping bytes through ``fold``."""
    data = fold[texts.data] if fold is not SAME else texts.data
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = letters[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[texts.offsets] = False
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside[1:]
    after[texts.offsets[1:] - 1] = False  # the last byte of each row; an empty row repeats its predecessor's
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(range_hashes(BYTE_VALUE[data], starts, ends), starts, ends, np.searchsorted(starts, texts.offsets))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words, rows not respected."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    return range_hashes(hashes, starts, starts + size)


def window_rows(rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the first window and the number of windows that lie wholly inside it."""
    return rows[:-1], np.maximum(0, np.diff(rows) - size + 1)


def spread(firsts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ranges ``first .. first + count``; return the positions and their range's number."""
    owner = np.repeat(np.arange(len(counts)), counts)
    begins = np.cumsum(counts) - counts
    return np.arange(len(owner)) - begins[owner] + firsts[owner], owner


class Anchors(NamedTuple):
    """Runs of neighbouring windows that share an anchor, the gram with the smallest hash in the window.

    ``grams`` is the anchor's hash, ``at`` its position, ``first`` and ``last`` the
    run's windows. Equal windows have equal anchors at equal distances, so they meet
    under the anchor's hash although only one position in many is an anchor.
    """

    grams: np.ndarray
    at: np.ndarray
    first: np.ndarray
    last: np.ndarray
    row: np.ndarray


def anchors(values: np.ndarray, rows: np.ndarray, size: int, gram: int) -> Anchors:
    """Anchors of all windows of ``size`` values that lie inside one row (``rows`` holds row offsets)."""
    width, total = size - gram + 1, len(values) - size + 1
    firsts, counts = rows[:-1], np.maximum(0, np.diff(rows) - size + 1)
    if total <= 0 or not counts.sum():
        none = np.zeros(0, np.int64)
        return Anchors(none.astype(np.uint64), none, none, none, none)
    grams = windows(values, gram)
    bits = np.uint64(len(grams).bit_length())
    low = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)  # the leftmost wins a tie
    reach = 1
    while reach * 2 <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < width:
        low = np.minimum(low[: total], low[width - reach :][: total])
    at = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    starts, row = spread(firsts, counts)
    at = at[starts]
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (row[1:] != row[:-1])]))
    return Anchors(grams[at[new]], at[new], starts[new], starts[np.append(new[1:], len(starts)) - 1], row[new])


def groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[pa.Table]:
    """Cut batches sorted by ``keys`` into one table for each key; only one key's rows are held."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(len(batch), bool)
        for values in columns:
            new[1:] |= values[1:] != values[:-1]
        begins = [0, *np.flatnonzero(new).tolist(), len(batch)]
        for a, b in zip(begins, begins[1:]):
            key = tuple(values[a] for values in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def bundles(batches: Iterator[pa.RecordBatch], key: str, least: int) -> Iterator[pa.Table]:
    """Tables of whole keys with about ``least`` bytes each, from batches sorted by ``key``."""
    held: list[pa.Table] = []
    size = 0
    for group in groups(batches, (key,)):
        held.append(group)
        size += group.nbytes
        if size >= least:
            yield pa.concat_tables(held)
            held, size = [], 0
    if held:
        yield pa.concat_tables(held)
