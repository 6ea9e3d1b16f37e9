"""Vectorised hashing of texts inside Arrow batches: words, byte strings and fixed-length windows.

A span of a sequence is hashed from prefix sums, so every window of a text costs the same few array operations,
whatever its length. Hashes are 64 bits and depend on the content alone, never on where the text lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text handled at a time; a longer document is a piece of its own.
CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 3  # odd, so it has an inverse modulo 2^64
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class SpanHash:
    """Hashes of any spans of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        power, self.inverse = _power_tables(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[: len(values)], out=self.sums[1:])

    def every(self, width: int) -> np.ndarray:
        """Hash of each ``width`` consecutive values."""
        return mix((self.sums[width:] - self.sums[:-width]) * self.inverse[: len(self.sums) - width])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


class Texts(NamedTuple):
    """Consecutive texts of a batch: their UTF-8 bytes end to end, text i at offsets[i]:offsets[i + 1]."""

    first: int
    offsets: np.ndarray
    data: np.ndarray


def text_column(text: Column) -> Column:
    """The text as Arrow binary, null as empty."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


def texts_of(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Split a column of texts without nulls (string or binary) into pieces of about ``limit`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        piece = offsets[first : last + 1]
        yield Texts(first, piece - piece[0], data[piece[0] : piece[-1]])
        first = last


class Words(NamedTuple):
    """Words of some texts: byte span, text index and hash of each; text i has the words bounds[i]:bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def words_of(texts: Texts, lower: bool = False) -> Words:
    """Words are the runs of anything but ASCII white space (space, tab to carriage return)."""
    data, offsets = texts.data, texts.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(offsets), np.int64), none.astype(np.uint64))
    if lower:
        data = lower_ascii(data)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty(len(data), bool)
    before[0] = False
    before[1:] = inside[:-1]
    after = np.empty(len(data), bool)
    after[-1] = False
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets), SpanHash(BYTE_VALUES[data]).of(starts, ends))


def windows_of(bounds: np.ndarray, length: int, width: int) -> np.ndarray:
    """For each of ``length`` elements, whether a window of ``width`` elements from there stays within its text."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.arange(width, length + width) <= ends


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values; the last width - 1 entries see what is left."""
    low, other, have = values.copy(), np.empty_like(values), 1
    while have < width:
        step = min(have, width - have)
        if step >= len(low):
            break
        np.minimum(low[:-step], low[step:], out=other[:-step])
        other[-step:] = low[-step:]
        low, other, have = other, low, have + step
    return low


class Stretches(NamedTuple):
    """Runs of neighbouring windows that share an anchor (see ``stretches_of``)."""

    first: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    anchors: np.ndarray
    digest: np.ndarray


def stretches_of(values: np.ndarray, bounds: np.ndarray, width: int, gram: int, most: int = 1024) -> Stretches:
    """Cut the windows of some texts into stretches by content.

    A window's anchor is the smallest hash among its ``gram``-element strings, so equal windows have equal anchors
    wherever they occur. A stretch is a run of neighbouring windows of one text with the same anchor, cut into pieces
    of ``most`` windows. ``anchors`` counts the places of the anchor in the uncut run and ``digest`` hashes all that
    the piece's windows cover: what repeats does so in stretches of equal digest, but for those at its rims.
    """
    n = len(values)
    inside = windows_of(bounds, n, width)
    if not inside.any():
        none = np.zeros(0, np.int64)
        return Stretches(none, none, none.astype(np.uint64), none, none.astype(np.uint64))
    spans = SpanHash(values)
    grams = spans.every(gram)
    low = np.uint64((1 << n.bit_length()) - 1)
    least = sliding_min((grams & ~low) | np.arange(len(grams), dtype=np.uint64), width - gram + 1)
    inside = inside[: len(least)]
    apart = inside.copy()
    apart[1:] &= ~inside[:-1] | (least[1:] != least[:-1])
    first = np.flatnonzero(apart)  # one for each place of an anchor
    last = np.flatnonzero(inside & ~np.append(inside[1:] & ~apart[1:], False))
    anchor = grams[(least[first] & low).astype(np.int64)]
    begin = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (first[1:] != last[:-1] + 1)))
    anchors = np.diff(np.append(begin, len(first)))
    run = last[begin + anchors - 1] + 1 - first[begin]
    first, anchor = first[begin], anchor[begin]
    if run.max() > most:
        pieces = -(-run // most)
        piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        run = np.minimum(np.repeat(run, pieces) - piece * most, most)
        first, anchor = np.repeat(first, pieces) + piece * most, np.repeat(anchor, pieces)
        anchors = np.repeat(anchors, pieces)
    return Stretches(first, run, anchor, anchors, spans.of(first, first + run - 1 + width))
