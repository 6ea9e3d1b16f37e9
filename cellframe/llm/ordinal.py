"""Grades documents by ordinal regression on hashed text (cumulative link model, logistic).

One weight vector is shared by all grades and ordered thresholds cut its score into grades, so a document has an
expected grade and the probability of each grade or better. The model is fitted on graded documents and then applied
to all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellframe.llm.hashing import BYTE_VALUES, SpanHash, Texts, lower_ascii, text_column, texts_of, words_of
from cellframe.sources.tables import read_table

#: Hashed features; each has one weight.
FEATURE_BITS = 20
#: Graded documents that the model is fitted on, at the most; they are chosen by a hash of their text.
TRAINING_DOCUMENTS = 20_000
#: Documents of the training set in which a feature must occur to count.
LEAST_DOCUMENTS = 8
EPOCHS = 12
RATE = 0.1


def features(texts: Texts) -> list[np.ndarray]:
    """Distinct features of each text: its words, their first four and five bytes and their last two, hashed, and
    the magnitude of their number."""
    words = words_of(texts, lower=True)
    if not len(words.starts):
        return [np.zeros(0, np.int32)] * (len(texts.offsets) - 1)
    spans = SpanHash(BYTE_VALUES[lower_ascii(texts.data)])
    heads = [spans.of(words.starts, np.minimum(words.starts + n, words.ends)) + np.uint64(n) for n in (4, 5)]
    tails = spans.of(np.maximum(words.ends - 2, words.starts), words.ends) + np.uint64(2)
    exact = np.column_stack([words.hashes, *heads, tails])
    hashed = ((exact * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    bounds = zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)
    return [np.append(np.unique(hashed[a:b]), np.int32((b - a).bit_length()))[: (b - a) * 5] for a, b in bounds]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(found: list[np.ndarray], grades: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that make the grades (0 to ``levels`` - 1) likely, by stochastic gradient steps."""
    common = np.bincount(np.concatenate(found), minlength=1 << FEATURE_BITS) >= LEAST_DOCUMENTS
    found = [x[common[x]] for x in found]
    weights, slopes = np.zeros(1 << FEATURE_BITS), np.full(1 << FEATURE_BITS, 1e-2)
    share = np.cumsum(np.bincount(grades, minlength=levels) + 1)[:-1] / (len(grades) + levels)
    cuts = np.log(share / (1 - share))
    chance = np.random.default_rng(7)
    for _ in range(EPOCHS):
        order = chance.permutation(len(found))
        for batch in np.array_split(order, max(len(found) // 64, 1)):
            sizes = np.array([len(found[i]) for i in batch])
            flat = np.concatenate([found[i] for i in batch])
            row = np.repeat(np.arange(len(batch)), sizes)
            score = np.bincount(row, weights[flat], len(batch))
            edges = np.concatenate([[-np.inf], cuts, [np.inf]])
            upper, lower = _sigmoid(edges[grades[batch] + 1] - score), _sigmoid(edges[grades[batch]] - score)
            likely = np.maximum(upper - lower, 1e-9)
            used, place = np.unique(flat, return_inverse=True)
            step = np.bincount(place, (upper + lower - 1)[row]) / len(batch) - 1e-5 * weights[used]
            slopes[used] += step * step
            weights[used] += RATE * step / np.sqrt(slopes[used])
            for k in range(levels - 1):
                push = np.where(grades[batch] == k, upper * (1 - upper) / likely, 0) - np.where(grades[batch] == k + 1, lower * (1 - lower) / likely, 0)
                cuts[k] += 0.1 * push.mean()
            cuts = np.maximum.accumulate(cuts + np.arange(levels - 1) * 1e-6)
    return weights, cuts


def fitted(graded: DataFrame, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model on texts with grades (text binary, grade int): few enough for one task."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(0)):
                found = [x.tobytes() for x in features(texts)]
                yield pa.record_batch([pa.array(found, pa.binary()), batch.column(1).slice(texts.first, len(found))], ["found", "grade"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches), pa.schema([("found", pa.binary()), ("grade", pa.int32())]))
        rows = rows.sort_by([("found", "ascending"), ("grade", "ascending")])  # the same model whatever order rows arrive in
        found = [np.frombuffer(x, np.int32) for x in rows.column(0).to_pylist()]
        grades = rows.column(1).to_numpy()
        weights, cuts = fit(found, grades, levels) if found else (np.zeros(1 << FEATURE_BITS), np.arange(levels - 1.0))
        yield pa.record_batch([pa.array([weights.astype(np.float32).tobytes()]), pa.array([cuts.tolist()])], ["weights", "cuts"])

    model = graded.mapInArrow(read, "found binary, grade int").repartition(1).mapInArrow(learn, "weights binary, cuts array<double>").first()
    return np.frombuffer(model.weights, np.float32), np.array(model.cuts)


def grade_documents(
    documents: DataFrame, grades: DataFrame, levels: int, id_col: str = "doc_id", text_col: str = "text",
    sample: int = TRAINING_DOCUMENTS, key_col: str | None = None,
) -> DataFrame:
    """Per document: its id, expected_grade, at_least (the probability of grade 1 or better, 2 or better, ...), kept.

    ``grades`` has the id and a ``grade`` from 0 to ``levels`` - 1 of some documents; at most about ``sample`` of them
    are used. A document is kept if the top grade is likelier than all others together. Null, empty and blank texts get
    the model's prior grade and are not kept. Rows without id or grade are not learned from; repeated rows are graded
    alike; other columns are ignored. With a ``key_col``, that column is returned in place of the id.
    """
    spark = documents.sparkSession
    known = grades.select(F.col(id_col).alias("id"), F.col("grade").cast("int").alias("grade")).dropna().dropDuplicates(["id"])
    share = min(1.0, sample / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    docs = documents.select(F.col(id_col).alias("id"), text_column(F.col(text_col)).alias("text"))
    weights, cuts = fitted(docs.join(F.broadcast(chosen), "id").select("text", "grade"), levels)
    model = spark.sparkContext.broadcast(weights)
    docs = documents.select(F.col(key_col or id_col).alias("id"), text_column(F.col(text_col)).alias("text"))
    schema = T.StructType([docs.schema["id"], *T.StructType.fromDDL("expected_grade double, at_least array<double>, kept boolean")])

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                found = features(texts)
                score = np.array([model.value[x].sum(dtype=np.float64) for x in found])
                tail = _sigmoid(score[:, None] - cuts)
                kept = (tail[:, -1] > 0.5) & np.array([len(x) > 0 for x in found])
                yield pa.record_batch([
                    batch.column(0).slice(texts.first, len(found)), pa.array(tail.sum(axis=1)), pa.array(tail.tolist(), pa.list_(pa.float64())), pa.array(kept)], schema.names)

    return docs.mapInArrow(grade, schema).withColumnRenamed("id", key_col or id_col)


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from the labels: 0 for toxic text, 1 for text of low quality, 2 for good text."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("grade"))


def graded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Grade all documents by a model of the labelled ones: toxic, low quality, good."""
    return grade_documents(read_table(spark, base, "documents"), label_grades(read_table(spark, base, "labels")), 3)
