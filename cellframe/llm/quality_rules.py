"""Quality rules for documents: counts that show junk, and divergence from what text of a language looks like.

Each language has two reference distributions, gathered over all its documents: of character classes and of its most
common words. A document is compared with every language by Jensen-Shannon distance and judged by the nearest, so the
declared language matters only for building the references. Short documents are judged by the counts alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellframe.llm.hashing import BYTE_VALUES, SpanHash, Texts, Words, mix, text_column, texts_of, words_of
from cellframe.sources.tables import read_table

#: Common words that a language's reference lists.
COMMON_WORDS = 40
#: Words below which a document is not compared with the references.
LEAST_WORDS = 50
#: Jensen-Shannon distances (base 2, 0 to 1) above which a document is rejected.
MOST_CLASS_DISTANCE, MOST_WORD_DISTANCE = 0.25, 0.42


def _classes() -> np.ndarray:
    """Class of each byte: small, capital, digit, space, line end, stop, other mark, start of a longer character."""
    out = np.full(256, 6, np.int64)
    out[97:123], out[65:91], out[48:58], out[[32, 9]], out[[10, 13]] = 0, 1, 2, 3, 4
    out[[44, 46, 59, 58, 63]] = 5  # , . ; : ?
    out[192:] = 7
    return out


CLASSES, CLASS_COUNT = _classes(), 8
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def class_counts(texts: Texts) -> np.ndarray:
    """Characters of each class for each text."""
    whole = (texts.data < 128) | (texts.data >= 192)
    row = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(texts.offsets))[whole]
    n = len(texts.offsets) - 1
    return np.bincount(row * CLASS_COUNT + CLASSES[texts.data[whole]], minlength=n * CLASS_COUNT).reshape(n, CLASS_COUNT)


def distance(found: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of counts from a distribution."""
    p = found / np.maximum(found.sum(axis=1, keepdims=True), 1)
    middle = (p + reference) / 2

    def gain(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, x * np.log2(np.maximum(x, 1e-300) / np.maximum(middle, 1e-300)), 0).sum(axis=1)

    return np.sqrt(np.maximum((gain(p) + gain(np.broadcast_to(reference, p.shape))) / 2, 0))


def _repeated(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs more than once in its text, and whether it did before."""
    own = mix(keys + mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    often, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    often[order[1:]] = same
    often[order[:-1]] |= same
    return often, before


def base_counts(texts: Texts, words: Words) -> dict[str, np.ndarray]:
    """Counts for each text: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    n, data, offsets = len(texts.offsets) - 1, texts.data, texts.offsets

    def summed(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[offsets])

    space = (data == 32) | ((data >= 9) & (data <= 13))
    text = np.repeat(np.arange(n), np.diff(words.bounds))
    repeated = np.zeros(len(text), bool)
    if len(text) >= 3:
        inside = np.flatnonzero(text[2:] == text[:-2])
        window = inside[_repeated(SpanHash(words.hashes).every(3)[inside], text[inside])[0]]
        for k in range(3):
            repeated[window + k] = True
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(offsets[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    owner = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, starts)], offsets[owner + 1])
    lines = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)  # those with a word
    starts, ends, owner = starts[lines], ends[lines], owner[lines]
    again = _repeated(SpanHash(BYTE_VALUES[data]).of(starts, ends), owner)[1] if len(starts) else np.zeros(0, bool)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": summed(~space & ((data < 128) | (data >= 192))),
        "n_symbols": summed(SYMBOLS[data]),
        "n_dup_lines": np.bincount(owner[again], minlength=n),
        "n_repeat_words": np.bincount(text[repeated], minlength=n),
    }


def references(docs: DataFrame) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Class distribution, and common word hashes with their shares, of each language of ``docs`` (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, rows = [], []
            language = np.array(batch.column(0).to_pylist(), object)
            total = {x: [np.zeros(CLASS_COUNT, np.int64), []] for x in set(language)}
            for texts in texts_of(batch.column(1)):
                own, classes, words = language[texts.first :][: len(texts.offsets) - 1], class_counts(texts), words_of(texts, lower=True)
                text = np.repeat(np.arange(len(own)), np.diff(words.bounds))
                for name in set(own):
                    total[name][0] += classes[own == name].sum(axis=0)
                    total[name][1].append(words.hashes[(own == name)[text]])
            for name, (classes, words) in total.items():
                word, times = np.unique(np.concatenate(words), return_counts=True) if words else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
                found = [*((0, k, n) for k, n in enumerate(classes.tolist())), (2, 0, int(times.sum())),
                         *((1, w, n) for w, n in zip(word.view(np.int64).tolist(), times.tolist(), strict=True))]
                names += [name] * len(found)
                rows += found
            kind, key, times = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch([pa.array(names, pa.string()), pa.array(kind, pa.int32()), pa.array(key, pa.int64()), pa.array(times, pa.int64())],
                                  ["lang", "kind", "key", "times"])

    counted = docs.where("lang is not null").mapInArrow(count, "lang string, kind int, key bigint, times bigint")
    found: dict[str, list] = {}
    total = counted.groupBy("lang", "kind", "key").agg(F.sum("times").alias("times"))
    place = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("times"), "key"))
    for row in total.withColumn("place", place).where(F.col("place") <= COMMON_WORDS).orderBy("lang", "kind", "place").collect():
        found.setdefault(row.lang, [np.zeros(CLASS_COUNT), [], 0])
        if row.kind == 0:
            found[row.lang][0][row.key] = row.times
        elif row.kind == 1:
            found[row.lang][1].append((row.key, row.times))
        else:
            found[row.lang][2] = row.times
    found = {k: v for k, v in found.items() if v[2]}
    common = [(np.array([k for k, _ in v[1][:COMMON_WORDS]], np.int64).view(np.uint64), np.array([n for _, n in v[1][:COMMON_WORDS]]) / v[2]) for v in found.values()]
    return np.array([v[0] / v[0].sum() for v in found.values()]), common


def nearest_distances(texts: Texts, words: Words, classes: np.ndarray, common: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Distance of each text's classes and common words from its nearest language; the nearest has the least sum."""
    n = len(texts.offsets) - 1
    text, counts = np.repeat(np.arange(n), np.diff(words.bounds)), class_counts(texts)
    best = np.ones((n, 2))
    for reference, (listed, share) in zip(classes, common, strict=True):
        order = np.argsort(listed)
        at = np.minimum(np.searchsorted(listed[order], words.hashes), max(len(listed) - 1, 0))
        column = np.where(listed[order][at] == words.hashes, order[at], len(listed)) if len(listed) else np.zeros(len(text), np.int64)
        size = len(listed) + 1
        found = np.bincount(text * size + column, minlength=n * size).reshape(n, size)
        now = np.column_stack([distance(counts, reference), distance(found, np.append(share, max(1 - share.sum(), 0)))])
        best = np.where((now.sum(axis=1) < best.sum(axis=1))[:, None], now, best)
    return best


def judge_quality(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Per document: its id, the base counts, base_failed, kept, class_distance and word_distance.

    Words are runs of anything but ASCII white space. ``base_failed`` holds for fewer than 50 words or if over half of
    them lie in repeated three-word runs. Other documents are kept unless they are too far from every language. Null
    and empty texts have no words and fail. A null language adds nothing to the references; without any reference the
    counts decide. Repeated rows are judged alike; other columns are ignored.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), text_column(F.col(text_col)).alias("text"))
    known = docs.sparkSession.sparkContext.broadcast(references(docs.select("lang", "text")))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = ", ".join(f"{x} bigint" for x in names) + ", base_failed boolean, kept boolean, class_distance double, word_distance double"
    schema = T.StructType([docs.schema["id"], *T.StructType.fromDDL(found)])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                counts = base_counts(texts, words_of(texts))
                failed = (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
                far = nearest_distances(texts, words_of(texts, lower=True), *known.value) if len(known.value[1]) else np.zeros((len(failed), 2))
                kept = ~failed & (far[:, 0] <= MOST_CLASS_DISTANCE) & (far[:, 1] <= MOST_WORD_DISTANCE)
                yield pa.record_batch([
                    batch.column(0).slice(texts.first, len(failed)), *(pa.array(counts[x].astype(np.int64)) for x in names),
                    *map(pa.array, (failed, kept, far[:, 0], far[:, 1]))], schema.names)

    return docs.select("id", "text").mapInArrow(judge, schema).withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Judge all documents by repetition counts and by divergence from their language."""
    return judge_quality(read_table(spark, base, "documents"))
