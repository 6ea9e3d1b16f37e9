"""Finds benchmark passages in documents, reworded ones included, by latent semantic retrieval.

Passages are TF-IDF vectors over the benchmark's words, reduced by a randomised singular value decomposition that is
fitted on the passages of all documents and of the benchmark items. Every passage of every document is then compared with all
items by cosine; candidates must share a long common subsequence of words with the item, and its answer. Words weigh by
how few documents have them outside of item text, so a passage that many documents copy is found like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellframe.llm.hashing import Texts, lower_ascii, text_column, texts_of, words_of
from cellframe.sources.tables import read_table

#: Words from one passage's start to the next, and of a passage: two steps.
STEP = 16
PASSAGE = 2 * STEP
#: Dimensions of the latent space, and columns into which the table of common terms is folded.
RANK, COLUMNS = 256, 512
#: Weight of all items in the latent space, as a share of that of all passages: what is rare in documents must fit in too.
ITEM_SHARE = 0.2
#: Pieces in which tasks pass on their tables, and tasks that add them up.
PIECES, ADDERS = 256, 32
#: Least cosine of a candidate, least share of the item's words in the common subsequence, and of its words' weight found.
LEAST_COSINE, LEAST_COMMON, LEAST_WEIGHT = 0.3, 0.6, 0.5
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 32  # ASCII punctuation


class Benchmark(NamedTuple):
    """Item ids; each item's words and its answer's as term numbers; sorted term hashes."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    terms: np.ndarray


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    found = words_of(Texts(texts.first, texts.offsets, _PLAIN[lower_ascii(texts.data)]))
    return found.hashes, found.bounds


def _numbers(hashes: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Term number of each word, -1 for those that no item has."""
    if not len(terms):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    return np.where(terms[at] == hashes, at, -1)


def read_benchmark(items: DataFrame, id_col: str, text_col: str, answer_col: str | None) -> Benchmark:
    rows = items.select(F.col(id_col).alias("id"), F.col(text_col).cast("string"), F.col(answer_col).cast("string") if answer_col else F.lit(""))
    rows = [r for r in rows.collect() if (r[1] or "").strip()]

    def split(column: int) -> list[np.ndarray]:
        return [x for texts in texts_of(pa.array([r[column] or "" for r in rows], pa.string())) for h, b in [_words(texts)] for x in np.split(h, b[1:-1])]

    words, answers = split(1), split(2)
    terms = np.unique(np.concatenate([*words, *answers, np.zeros(0, np.uint64)]))
    return Benchmark([r.id for r in rows], [_numbers(x, terms) for x in words], [_numbers(x, terms) for x in answers], terms)


def total_of(docs: DataFrame, size: int, add: Callable[[np.ndarray, Texts], None]) -> np.ndarray:
    """The cells that ``add`` fills from all texts. Each task fills its own; they are added up piece by piece in tasks."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for texts in texts_of(batch.column(0)):
                add(total, texts)
        for piece, values in enumerate(np.array_split(total.astype(np.float32), PIECES)):
            yield pa.record_batch([pa.array([piece]), pa.array([values.tobytes()], pa.binary())], ["piece", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, cells in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[piece] = sums.get(piece, 0.0) + np.frombuffer(cells.as_buffer(), np.float32).astype(np.float64)
        yield pa.record_batch([pa.array(list(sums), pa.int64()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["piece", "cells"])

    schema = "piece bigint, cells binary"
    pieces = dict(docs.select("text").mapInArrow(fill, schema).repartition(ADDERS, "piece").mapInArrow(merge, schema).collect())
    return np.frombuffer(b"".join(pieces[x] for x in sorted(pieces)), np.float64) if pieces else np.zeros(size)


def add_common_terms(table: np.ndarray, number: np.ndarray, bounds: np.ndarray) -> None:
    """Add, for each passage and any two of its terms, the product of their shares in the passage's unit vector.

    Rows are first terms and columns second ones. With more terms than columns, terms share columns with random signs. The
    last row counts the passages.
    """
    size, width = len(table) - 1, table.shape[1]
    at = np.flatnonzero(number >= 0)
    if not len(at):
        return
    chance = np.random.default_rng(11)
    column, sign = chance.permutation(size) % width, chance.choice([-1.0, 1.0], size)
    cuts = np.diff(bounds) // PASSAGE + 1
    text = np.repeat(np.arange(len(cuts)), np.diff(bounds))[at]
    keys, times = np.unique(((np.cumsum(cuts) - cuts)[text] + (at - bounds[text]) // PASSAGE) * size + number[at], return_counts=True)
    passage, term = np.divmod(keys, size)
    starts = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
    count = np.diff(np.append(starts, len(term)))
    value = times / np.repeat(np.sqrt(np.add.reduceat(times * times, starts)), count)
    for first in range(0, len(starts), 2000):  # a long text has very many pairs of terms
        many = count[first : first + 2000]
        here = slice(starts[first], starts[first] + many.sum())
        own, share, start = term[here], value[here], np.repeat(np.cumsum(many) - many, many)
        many = np.repeat(many, many)
        other = np.arange(many.sum()) + np.repeat(start - np.cumsum(many) + many, many)
        np.add.at(table.reshape(-1), np.repeat(own * width, many) + column[own][other], np.repeat(share, many) * (share * sign[own])[other])
    table[-1, 0] += len(starts)


def corpus_statistics(docs: DataFrame, known: Benchmark) -> tuple[np.ndarray, int, np.ndarray]:
    """Documents that have each term, the number of documents, and which terms their passages have in common.

    A word beside the same neighbour as in an item is not counted: copies of an item don't make its words common.
    """
    terms = known.terms
    size = len(terms)
    pairs = np.unique(np.concatenate([x[:-1] * size + x[1:] for x in known.words]))
    shape = (size + 1, max(min(COLUMNS, size), 1))

    def add(cells: np.ndarray, texts: Texts) -> None:
        counts, common = cells[: size + 1], cells[size + 1 :].reshape(shape)
        hashes, bounds = _words(texts)
        number = _numbers(hashes, terms)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        first = np.flatnonzero((number[:-1] >= 0) & (number[1:] >= 0) & (text[:-1] == text[1:]))
        first = first[_numbers(number[first] * size + number[first + 1], pairs) >= 0]
        own = number >= 0
        own[first] = own[first + 1] = False
        counts[:-1] += np.bincount(np.unique(text[own] * size + number[own]) % max(size, 1), minlength=size)
        counts[-1] += len(bounds) - 1
        add_common_terms(common, number, bounds)

    found = total_of(docs, (size + 1) * (1 + shape[1]), add)
    return found[:size], int(found[size]), found[size + 1 :].reshape(shape)


def latent_space(known: Benchmark, common: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Term vectors (terms x rank) of the leading singular space of all passages and items, by their weighted terms."""
    items = np.zeros(common.shape)
    add_common_terms(items, np.concatenate(known.words), np.cumsum([0, *map(len, known.words)]))
    table = common[:-1] + items[:-1] * max(4.0, ITEM_SHARE * common[-1, 0] / max(items[-1, 0], 1))
    return np.linalg.svd(table * weights[:, None], full_matrices=False)[0][:, :RANK] * weights[:, None]


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence."""
    row = np.zeros(len(b) + 1, np.int64)
    for x in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == x)))
    return int(row[-1])


def reach(words: np.ndarray) -> int:
    """Words before and after a passage that may belong to the same copy of an item."""
    return max(len(words) - PASSAGE // 2, 0) + STEP


def enough_weight(steps: np.ndarray, at: np.ndarray, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Those of the steps ``at`` around which the item's words may reach ``LEAST_WEIGHT``; repeated words count again."""
    own = np.unique(words)
    value = np.zeros(len(weights) + 1)  # the last one is for -1
    value[own] = weights[own]
    around = -(-reach(words) // STEP)
    near = np.clip(at[:, None] + np.arange(-around, around + 2), 0, len(steps) - 1)
    return at[value[steps[near]].sum(axis=(1, 2)) >= LEAST_WEIGHT * value.sum() - 1e-6]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def find_leaks(
    documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", answer_col: str | None = None,
) -> DataFrame:
    """Per document: its id, leaked (whether it holds a benchmark item) and item_ids, sorted.

    Words are compared without case and ASCII punctuation. An item is found if a passage shares a common subsequence of
    60 % of its words or more, and half of their weight; with an ``answer_col``, all words of the answer too. The
    items are held in memory by every task. Items without text are ignored, null and empty documents hold none;
    repeated rows are judged alike; other columns are ignored.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(id_col).alias("id"), text_column(F.col(text_col)).alias("text"))
    known = read_benchmark(items, item_id_col, item_text_col, answer_col)
    item_type = items.schema[item_id_col].dataType
    if not known.ids:
        none = F.array().cast(T.ArrayType(item_type))
        return docs.select(F.col("id").alias(id_col), F.lit(False).alias("leaked"), none.alias("item_ids"))
    counts, rows, common = corpus_statistics(docs, known)
    weights = np.log((rows + 1) / (counts + 1)) + 0.1
    space = latent_space(known, common, weights).astype(np.float32)
    vectors = _unit(np.array([space[x].sum(axis=0) for x in known.words]).reshape(len(known.words), space.shape[1]))
    model = spark.sparkContext.broadcast((known, space, vectors, weights))
    item_arrow = pa.list_(pa.string() if isinstance(item_type, T.StringType) else pa.int64())
    schema = T.StructType([docs.schema["id"], T.StructField("leaked", T.BooleanType()), T.StructField("item_ids", T.ArrayType(item_type))])

    def holds(item: int, number: np.ndarray, at: int, known: Benchmark, weights: np.ndarray) -> bool:
        words, answer = known.words[item], known.answers[item]
        region = number[max(at - reach(words), 0) : at + PASSAGE + reach(words)]
        own = np.unique(words)
        if weights[own[np.isin(own, region)]].sum() < LEAST_WEIGHT * weights[own].sum() or not np.isin(answer, region).all():
            return False
        return common_subsequence(words, region) >= LEAST_COMMON * len(words)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, space, vectors, weights = model.value
        padded = np.vstack([space, np.zeros((1, space.shape[1]), np.float32)])  # the last row is for -1
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                hashes, bounds = _words(texts)
                number, n = _numbers(hashes, known.terms), len(bounds) - 1
                found: list[set[int]] = [set() for _ in range(n)]
                steps = np.append(number, np.full(STEP + -len(number) % STEP, -1)).reshape(-1, STEP)
                for first in range(0, len(steps) - 1, 2000):
                    part = steps[first : first + 2001]
                    vector = np.zeros((len(part), space.shape[1]), np.float32)
                    for k in range(STEP):
                        vector += padded[part[:, k]]
                    near = vectors @ _unit(vector[:-1] + vector[1:]).T >= LEAST_COSINE
                    for item in np.flatnonzero(near.any(axis=1)).tolist():
                        for at in (STEP * enough_weight(steps, first + np.flatnonzero(near[item]), known.words[item], weights)).tolist():
                            # a passage may run over the end of a text; each text is checked on its own words
                            for text in range(int(np.searchsorted(bounds, at, "right")) - 1, n):
                                if bounds[text] >= at + PASSAGE:
                                    break
                                if item not in found[text] and holds(item, number[bounds[text] : bounds[text + 1]], int(at - bounds[text]), known, weights):
                                    found[text].add(item)
                ids = [sorted(known.ids[i] for i in x) for x in found]
                yield pa.record_batch([batch.column(0).slice(texts.first, n), pa.array([bool(x) for x in ids]), pa.array(ids, item_arrow)], schema.names)

    return docs.mapInArrow(search, schema).withColumnRenamed("id", id_col)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Find the documents that hold benchmark passages."""
    return find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
