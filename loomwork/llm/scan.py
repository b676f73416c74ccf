"""Word and shingle hashes of whole text columns, computed with NumPy on Arrow buffers.

A word is a maximal run of characters other than space and tab to carriage return. Those separators are single
bytes in UTF-8, so words are found on bytes. Each word's hash is taken from running polynomial sums over the block,
so no Python loop runs over words. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19  # texts are hashed in blocks of about this size; one longer text makes a block of its own
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_tables: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    table = _tables.get(base)
    if table is None or len(table) < n:
        size = max(n, 2 * BLOCK_BYTES)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        table = np.cumprod(table)
        if size <= 2 * BLOCK_BYTES:
            _tables[base] = table
    return table[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the byte spans [start, end) of a block; equal spans get equal hashes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, one text after the other, and each text's bounds in them."""
    column = column.fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into blocks of about BLOCK_BYTES of text, with the bytes and bounds of their texts."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, bounds = utf8(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, "right")) - 1)
            yield batch.slice(first, last - first), data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
            first = last


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word in a block; words do not run on from one text to the next."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    begins[edges] = inside[edges + 1]
    stops[edges - 1] = inside[edges]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lower-case the letters A to Z and leave every other byte."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's words, and where each text's words begin and end among them."""
    starts, ends = word_spans(data, bounds)
    return span_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of `size` neighbouring words."""
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        total += words[k : len(words) - size + 1 + k] * np.uint64(pow(_BASE, k + 1, 1 << 64))
    return mix(total)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles as sorted hashes.

    A text with fewer words than a shingle has its whole word sequence as one; a text without words has none.
    """
    words, at = word_hashes(fold_case(data), bounds)
    shingles = sequence_hashes(words, size)
    for first, last in zip(at[:-1].tolist(), at[1:].tolist()):
        if last - first >= size:
            yield np.unique(shingles[first : last - size + 1])
        else:
            yield sequence_hashes(words[first:last], last - first) if last > first else np.zeros(0, np.uint64)
