"""Tokenising and hashing whole Arrow text columns with numpy.

Texts stay UTF-8 bytes.  Every separator these operators know is a single ASCII
byte, and all bytes of other characters are 0x80 or above, so splitting bytes
gives the same words as splitting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at a time.  A longer single text forms a block of its own.
BLOCK_BYTES = 2 << 20

#: Bytes with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that end at white space: all but 0x20 and 0x09-0x0D.
UNSPACED = np.ones(256, dtype=bool)
UNSPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words of letters and digits: 0-9, a-z after lower-casing, and all of 0x80 and above.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers = np.ones(1, dtype=np.uint64)


class Words(NamedTuple):
    """Words of a block of texts in order: byte spans in the block, and where each text's words begin."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(count: int) -> np.ndarray:
    """The first ``count`` or more powers of the hash multiplier."""
    global _powers
    if len(_powers) < count:
        steps = np.full(max(count, 1024), _MULTIPLIER, dtype=np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offset of each text; null texts are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def text_blocks(batches: Iterator[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Split batches so that the texts of a block (column ``text``) take ``limit`` bytes or are a single row."""
    for batch in batches:
        _, offsets = utf8(batch.column("text"))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes`` within each text."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = word_bytes[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    cuts = cuts[inside[cuts]]
    opens[cuts] = True
    closes = np.zeros_like(opens)
    closes[1:] = inside[:-1] & ~inside[1:]
    closes[cuts[inside[cuts - 1]]] = True
    start = np.flatnonzero(opens)
    return Words(start, np.flatnonzero(closes), np.searchsorted(start, offsets))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span."""
    if not len(start):
        return np.zeros(0, np.uint64)
    lengths = end - start
    first = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    values = _BYTE_VALUES[data[within + np.repeat(start, lengths)]] * powers(int(lengths.max()))[within]
    return mix(np.add.reduceat(values, first))


def hash_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive word hashes; item i starts at word i."""
    count = max(0, len(hashes) - width + 1)
    total = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        total += hashes[i : i + count] * powers(width + 2)[i + 1]
    return mix(total)
