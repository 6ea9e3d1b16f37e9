"""Finds what repeats anywhere in a corpus and removes it: the plan shared by the byte and the word operators.

Every window of ``width`` elements (bytes or words) belongs to a stretch, a run of neighbouring windows cut by content
(``hashing.stretches_of``). Equal windows always lie in stretches with equal anchors, so

1. a count-min sketch of the anchors drops the stretches that can't repeat, before anything is shuffled;
2. equal stretches are counted with partial aggregation, which folds large groups of copies early;
3. only the distinct stretches are compared window by window, by the caller's method, and the answers go back to all
   places of each stretch by a join that Spark can split when one stretch is very frequent.

A document is its id and the hash of its text, so repeated rows, repeated ids and null ids need no special care.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellframe.llm.grouping import whole_groups
from cellframe.llm.hashing import SpanHash, Texts, stretches_of, text_column, texts_of
from cellframe.llm.sketch import RepeatedKeys, cell_bits, repeated_keys, text_bytes
from cellframe.session import run_folder


#: Distinct stretches of one anchor that a task compares; more are compared window by window over all tasks.
CROWD = 2000


class Elements(NamedTuple):
    """The sequence in which repeats are sought: 64-bit values of all elements and each text's bounds among them."""

    values: np.ndarray
    bounds: np.ndarray


class Method(NamedTuple):
    """Window width and anchor length in elements, mean bytes an element, how texts are read, and what is compared.

    ``content(texts, elements, first, count)`` is the binary payload of each stretch for the window comparison.
    """

    width: int
    gram: int
    element_bytes: float
    elements: Callable[[Texts], Elements]
    content: Callable[[Texts, Elements, np.ndarray, np.ndarray], list[bytes]]


def identified(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents as id, version (hash of the text) and the text as binary, null as empty."""
    text = text_column(F.col(text_col))
    return documents.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))


def candidate_stretches(docs: DataFrame, method: Method) -> DataFrame:
    """Stretches whose anchor may occur more than once, as a stored table; the payload comes once a batch and digest."""
    spark = docs.sparkSession
    expected = text_bytes(docs, "text") / method.element_bytes * 2.2 / (method.width - method.gram + 2)
    bits = cell_bits(expected)

    def anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for texts in texts_of(batch.column(0)):
            found = stretches_of(*method.elements(texts), method.width, method.gram)
            yield np.repeat(found.anchor, np.minimum(found.anchors, 2))

    sketch = spark.sparkContext.broadcast(repeated_keys(docs.select("text"), anchors, bits).flags)
    found = "first int, windows int, anchors int, anchor bigint, digest bigint, content binary"
    schema = T.StructType([docs.schema["id"], docs.schema["version"], *T.StructType.fromDDL(found)])

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = RepeatedKeys(bits, sketch.value)
        for batch in batches:
            seen: set[int] = set()
            for texts in texts_of(batch.column(2)):
                elements = method.elements(texts)
                found = stretches_of(*elements, method.width, method.gram)
                keep = np.flatnonzero(repeated.may_repeat(found.anchor))
                if not len(keep):
                    continue
                first, count, digest = found.first[keep], found.count[keep], found.digest[keep]
                text = np.searchsorted(elements.bounds, first, "right") - 1
                fresh = np.array([not (d in seen or seen.add(d)) for d in digest.tolist()])
                payloads = iter(method.content(texts, elements, first[fresh], count[fresh]))
                content = [next(payloads) if new else None for new in fresh]
                rows = pa.array(texts.first + text)
                yield pa.record_batch([
                    batch.column(0).take(rows), batch.column(1).take(rows),
                    pa.array((first - elements.bounds[text]).astype(np.int32)), pa.array(count.astype(np.int32)),
                    pa.array(np.minimum(found.anchors[keep], 2).astype(np.int32)),
                    pa.array(found.anchor[keep].view(np.int64)), pa.array(digest.view(np.int64)),
                    pa.array(content, pa.binary()),
                ], schema.names)

    path = run_folder(spark, "stretches")
    docs.select("id", "version", "text").mapInArrow(stretches, schema).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def distinct_stretches(stretches: DataFrame) -> DataFrame:
    """One row for each stretch content, with the number of its copies."""
    return stretches.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), F.max("anchors").alias("anchors"), F.max("windows").alias("windows"),
        F.first("content", ignorenulls=True).alias("content"),
    )


def repeated_covers(
    stretches: DataFrame, width: int, hashes: Callable[[bytes], np.ndarray],
    compare: Callable[[list[bytes], np.ndarray], list[np.ndarray]],
) -> DataFrame:
    """For each distinct stretch with a repeated window: anchor, digest and what those windows cover.

    ``cover`` lists the covered runs as start, end, start, ... from the stretch's first element. A stretch with copies
    is covered whole. Others are compared with those of their anchor: in a task that holds all of them, by
    ``compare(payloads, copies)``, which returns each one's repeated windows; or, for the few anchors with more than
    ``CROWD`` distinct stretches, by grouping window ``hashes`` over all tasks.
    """
    spark = stretches.sparkSession
    path = run_folder(spark, "crowded-anchors")
    variants = stretches.select("anchor", "digest").distinct().groupBy("anchor").count()
    variants.where(F.col("count") > CROWD).select("anchor").write.parquet(path)
    crowded = spark.read.parquet(path)  # its size decides how it is joined
    distinct = distinct_stretches(stretches)
    found = distinct.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    schema = "anchor bigint, digest bigint, cover array<int>"

    def by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "anchor", "content"):
            anchor, copies = (group.column(k).to_numpy() for k in ("anchor", "copies"))
            single = np.append(True, anchor[1:] != anchor[:-1])
            single &= np.append(single[1:], True)
            check = ~single | (group.column("anchors").to_numpy() > 1)
            covers = [[0, n + width - 1] if c > 1 else [] for n, c in zip(group.column("windows").to_pylist(), copies, strict=True)]
            rows = np.flatnonzero(check)
            for i, windows in zip(rows, compare(group.column("content").take(rows).to_pylist(), copies[rows]), strict=True):
                if not covers[i] and len(windows):
                    covers[i] = cover(windows, width)
            rows = [i for i, x in enumerate(covers) if x]
            yield pa.record_batch([
                *(group.column(k).take(rows).combine_chunks() for k in ("anchor", "digest")),
                pa.array([covers[i] for i in rows], pa.list_(pa.int32()))], ["anchor", "digest", "cover"])

    shared = exact_windows(distinct.join(crowded, "anchor", "left_semi"), width, hashes)
    return found.mapInArrow(by_anchor, schema).unionByName(shared)


def cover(windows: np.ndarray, width: int) -> list[int]:
    """Ends of the runs of elements that the windows starting at sorted ``windows`` cover: start, end, start, ..."""
    begin = np.flatnonzero(np.append(True, windows[1:] > windows[:-1] + width))
    last = np.append(begin[1:], len(windows)) - 1
    return np.column_stack([windows[begin], windows[last] + width]).ravel().tolist()


def exact_windows(distinct: DataFrame, width: int, hashes: Callable[[bytes], np.ndarray]) -> DataFrame:
    """Group the windows of distinct stretches by content: for each stretch, what its repeated windows cover.

    Counting is a partial aggregation, and the counts go back to the stretches by a join that Spark can split, so a
    window that a large part of the corpus shares fills no task.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashes(x) for x in batch.column(3).to_pylist()]
            sizes = np.array([len(x) for x in found], np.int64)
            rows = pa.array(np.repeat(np.arange(len(found)), sizes))
            place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            window = np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.record_batch(
                [*(batch.column(i).take(rows) for i in range(3)), pa.array(place.astype(np.int32)), pa.array(window)],
                ["anchor", "digest", "copies", "place", "window"])

    windows = distinct.select("anchor", "digest", "copies", "content").mapInArrow(
        explode, "anchor bigint, digest bigint, copies bigint, place int, window bigint")
    repeated = windows.groupBy("anchor", "window").agg(F.sum("copies").alias("times")).where("times > 1")
    found = windows.join(repeated.hint("rebalance"), ["anchor", "window"]).groupBy("anchor", "digest")
    return found.agg(F.flatten(F.collect_list(F.array("place", F.col("place") + width))).alias("cover"))


def remove_covered(
    docs: DataFrame, stretches: DataFrame, covers: DataFrame, schema: str,
    summary: Callable[[bytes, np.ndarray], tuple],
) -> DataFrame:
    """Bring the covers of all stretches to their documents and summarise each one.

    ``summary(text, spans)`` gets the removed spans, sorted and apart, as an n x 2 array of element numbers.
    """
    spans = (
        stretches.drop("content").join(covers, ["anchor", "digest"])
        .select("id", "version", F.transform("cover", lambda x: x + F.col("first")).alias("cover"))
        .groupBy("id", "version").agg(F.flatten(F.collect_list("cover")).alias("spans"))
    )
    known = (docs["id"].eqNullSafe(spans["id"])) & (docs["version"] == spans["version"])
    joined = docs.join(spans, known, "left").select(docs["id"], docs["text"], spans["spans"])
    full = T.StructType([joined.schema["id"], *T.StructType.fromDDL(schema)])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [summary(text.as_py(), union(ends.values.to_numpy() if ends.is_valid else None))
                    for text, ends in zip(batch.column(1), batch.column(2), strict=True)]
            columns = [batch.column(0), *map(pa.array, zip(*rows, strict=True))]
            yield pa.record_batch(columns, full.names)

    return joined.mapInArrow(summarise, full)


def union(ends: np.ndarray | None) -> np.ndarray:
    """Sorted disjoint runs that cover the same elements as the given [start, end) pairs; touching runs are joined."""
    if ends is None or not len(ends):
        return np.zeros((0, 2), np.int64)
    pairs = ends.reshape(-1, 2).astype(np.int64)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    reach = np.maximum.accumulate(pairs[:, 1])
    begin = np.flatnonzero(np.append(True, pairs[1:, 0] > reach[:-1]))
    return np.column_stack([pairs[begin, 0], reach[np.append(begin[1:], len(pairs)) - 1]])


def digest_hex(*parts: bytes) -> str:
    out = hashlib.sha256()
    for part in parts:
        out.update(part)
    return out.hexdigest()


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of each window of ``width`` elements."""
    return SpanHash(values).every(width)
