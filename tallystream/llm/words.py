"""Vectorised scanning of words in Arrow text columns.

A word is a maximal run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.  Those six are single bytes in UTF-8, so the
scan works on the bytes of a column.  Every word gets a 64-bit key that depends on
its bytes alone; stretches of words get keys from prefix sums over the word keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text scanned at once; a longer text is scanned alone, whole.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_MASK = (1 << 64) - 1
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_KEY = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOWER_KEY = _BYTE_KEY.copy()
_LOWER_KEY[65:91] = _BYTE_KEY[97:123]

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            table = np.ones(1, np.uint64)
            while len(table) < size:
                table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
            tables.append(table)
        _powers = tables[0], tables[1]
    return _powers[0][:n], _powers[1][:n]


def stretch_keys(keys: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A key for each stretch ``keys[first:last]``; equal stretches get equal keys."""
    power, inverse = _power_tables(len(keys) + 1)
    sums = np.zeros(len(keys) + 1, np.uint64)
    np.cumsum(keys * power[:-1], out=sums[1:])
    return mix((sums[last] - sums[first]) * inverse[first] + (last - first).astype(np.uint64))


@dataclass
class Words:
    """The words of some texts, in order."""

    data: np.ndarray  #: bytes of all texts
    text_start: np.ndarray  #: first byte of each text, and the end of the last
    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: byte after each word
    first: np.ndarray  #: index of each text's first word, and the number of words
    key: np.ndarray  #: 64-bit key of each word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, length: int) -> np.ndarray:
        """First words of all windows of ``length`` words that lie within one text."""
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(self.key))
        return np.flatnonzero(left >= length)


def scan_words(texts: pa.Array, lower: bool = False, between: np.ndarray = _SPACE) -> Words:
    """Finds the words of a text column; null counts as empty.

    ``lower`` gives words that differ only in the case of A-Z the same key.  ``between``
    says for each of the 256 bytes whether it lies between words.
    """
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~between[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]  # a text also ends the word before it
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_KEY if lower else _BYTE_KEY)[data] * power[:-1], out=sums[1:])
    key = mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), key)


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts record batches between rows so that a block holds about ``size`` bytes of text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        group = np.cumsum(lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(lengths)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
