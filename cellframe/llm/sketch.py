"""Count-min sketches of 64-bit keys, built per partition and merged by segment.

Each partition counts its keys in two rows of cells and ships only the cells it touched. Merging adds the counts of
all partitions. The smaller of a key's two cells never falls short of its count, so what may repeat is never lost. The
driver and the executors hold one bit a cell where only repetition matters, else one byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellframe.llm.hashing import mix

#: Bits of a cell number that fall within a segment.
SEGMENT_BITS = 18
#: The largest sketch: 2^30 cells, of which the driver and each Python worker hold 128 MB of bits.
MAX_CELL_BITS = 30
#: Keys a partition gathers before it ships them.
_FLUSH = 1 << 22


def cell_bits(expected_keys: float) -> int:
    """Sketch size for a number of keys: at least 16 cells a key, up to the largest sketch."""
    return int(min(MAX_CELL_BITS, max(SEGMENT_BITS + 1, np.ceil(np.log2(max(expected_keys, 1) * 16)))))


def cells_of(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The key's cell in the first and in the second half of the sketch."""
    half = np.uint64(bits - 1)
    h = mix(keys)
    return h >> (np.uint64(64) - half), (h & np.uint64((1 << int(half)) - 1)) | np.uint64(1 << int(half))


def _partial(cells: np.ndarray, most: int) -> pa.RecordBatch:
    """The touched cells of each segment, each listed as often as it was counted, but ``most`` times at the most."""
    cells = np.sort(cells)
    above = np.zeros(len(cells), bool)
    above[most:] = cells[most:] == cells[:-most]
    cells = cells[~above]
    segment = (cells >> np.uint64(SEGMENT_BITS)).astype(np.int32)
    begin = np.flatnonzero(np.append(True, segment[1:] != segment[:-1])) if len(cells) else np.zeros(0, np.int64)
    low = (cells & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.uint32)
    parts = [low[a:b].tobytes() for a, b in zip(begin, np.append(begin[1:], len(cells)), strict=True)]
    return pa.record_batch([pa.array(segment[begin], pa.int32()), pa.array(parts, pa.binary())], ["segment", "cells"])


class RepeatedKeys:
    """Answers whether a key may occur twice; never false for one that does."""

    def __init__(self, bits: int, flags: np.ndarray):
        self.bits, self.flags = bits, flags

    def may_repeat(self, keys: np.ndarray) -> np.ndarray:
        out = np.ones(len(keys), bool)
        for cell in cells_of(keys, self.bits):
            out &= (self.flags[(cell >> np.uint64(3)).astype(np.int64)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return out


class KeyCounts:
    """Estimates how often keys occur, never too low, up to 255."""

    def __init__(self, bits: int, counts: np.ndarray):
        self.bits, self.counts = bits, counts

    def of(self, keys: np.ndarray) -> np.ndarray:
        first, second = (self.counts[cell.astype(np.int64)] for cell in cells_of(keys, self.bits))
        return np.minimum(first, second)


def repeated_keys(df: DataFrame, keys: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int) -> RepeatedKeys:
    """Sketch the keys that ``keys`` finds in each Arrow batch of ``df``; a key listed twice counts twice."""
    return RepeatedKeys(bits, _merged(df, keys, bits, 2, lambda total: np.packbits(total >= 2, bitorder="little")))


def key_counts(df: DataFrame, keys: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int) -> KeyCounts:
    """As ``repeated_keys``, with counts."""
    return KeyCounts(bits, _merged(df, keys, bits, 255, lambda total: total.astype(np.uint8)))


def _merged(
    df: DataFrame, keys: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int, most: int,
    reduced: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for found in keys(batch):
                held.extend(cells_of(found, bits))
                size += 2 * len(found)
                if size > _FLUSH:
                    yield _partial(np.concatenate(held), most)
                    held, size = [], 0
        if size:
            yield _partial(np.concatenate(held), most)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, total = None, np.zeros(1 << SEGMENT_BITS, np.int64)

        def flags() -> pa.RecordBatch:
            packed = reduced(np.minimum(total, most)).tobytes()
            return pa.record_batch([pa.array([segment], pa.int32()), pa.array([packed], pa.binary())], ["segment", "flags"])

        for batch in batches:
            for number, cells in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if number != segment:
                    if segment is not None:
                        yield flags()
                    segment = number
                    total[:] = 0
                np.add.at(total, np.frombuffer(cells.as_buffer(), np.uint32), 1)
        if segment is not None:
            yield flags()

    merged = (
        df.mapInArrow(count, "segment int, cells binary")
        .repartition("segment")
        .sortWithinPartitions("segment")
        .mapInArrow(merge, "segment int, flags binary")
    )
    width = len(reduced(np.zeros(1 << SEGMENT_BITS, np.int64)))
    out = np.zeros(width << (bits - SEGMENT_BITS), np.uint8)
    merged.persist()
    merged.count()  # all tasks at once; the iterator below takes one after another
    for row in merged.toLocalIterator() if len(out) > 1 << 25 else merged.collect():
        out[row.segment * width : (row.segment + 1) * width] = np.frombuffer(row.flags, np.uint8)
    merged.unpersist()
    return out


def text_bytes(df: DataFrame, text: str) -> int:
    """Bytes of all texts of a column."""
    return df.agg(F.coalesce(F.sum(F.octet_length(F.col(text).cast("string"))), F.lit(0))).first()[0]
