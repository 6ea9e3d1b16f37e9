"""Identifies the language of web pages by fusing several kinds of evidence (Bayes).

The text speaks through byte trigram frequencies learned from documents of known language. The declared markup
language and the address suffix count by how they go with the text's language over all pages. The host's prior is
smoothed towards its domain's, and that towards the prior of all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellframe.llm.hashing import Texts, lower_ascii, text_column, texts_of
from cellframe.llm.url_filter import host_and_path
from cellframe.session import run_folder
from cellframe.sources.tables import read_table

BUCKET_BITS = 15
#: Trigrams that a text's evidence is worth at the most: neighbours depend on each other, so more add little.
WORTH = 60
#: Pages that a wider group's prior is worth in a narrower one.
SMOOTHING = 5.0
_MARKUP = re.compile(rb"(?s)<script.*?</script>|<style.*?</style>|<[^>]*>")


def _trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of each three bytes in a row."""
    data = lower_ascii(texts.data).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    key = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
    text = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(texts.offsets))
    inside = text[2:] == text[:-2]
    return (key >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)[inside], text[2:][inside]


def trigram_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``docs`` (lang, text) in order, and the log probability of each trigram bucket in each."""

    def summed(batches: Iterator[pa.RecordBatch], texts: bool) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            for name in set(names):
                total.setdefault(name, np.zeros(1 << BUCKET_BITS, np.int64))
            if not texts:
                for name, counts in zip(names, batch.column(1).to_pylist(), strict=True):
                    total[name] += np.frombuffer(counts, np.int64)
                continue
            for piece in texts_of(batch.column(1)):
                bucket, text = _trigrams(piece)
                own = names[piece.first :][: len(piece.offsets) - 1]
                for name in set(own):
                    total[name] += np.bincount(bucket[(own == name)[text]], minlength=1 << BUCKET_BITS)
        if total:
            yield pa.record_batch([pa.array(list(total)), pa.array([x.tobytes() for x in total.values()])], ["lang", "counts"])

    schema = "lang string, counts binary"
    counted = docs.where("lang is not null").mapInArrow(lambda x: summed(x, True), schema)
    rows = sorted(counted.repartition("lang").mapInArrow(lambda x: summed(x, False), schema).collect())
    counts = np.array([np.frombuffer(r.counts, np.int64) for r in rows], float).reshape(-1, 1 << BUCKET_BITS) + 0.5
    return [r.lang for r in rows], np.log(counts / counts.sum(axis=1, keepdims=True))


def identify_languages(pages: DataFrame, documents: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page: its id, host, declared language, lang, probability, and text_lang, the verdict of the text alone.

    ``documents`` has ``lang`` and ``text``; its languages are the ones told apart, and ties go to the first by name.
    Pages without text are judged by the other evidence; null and malformed addresses share one empty host. Without any
    known language, lang is null. Repeated rows are judged alike; other columns are ignored.
    """
    spark = pages.sparkSession
    names, table = trigram_model(documents.select(F.col("lang").cast("string").alias("lang"), text_column(F.col("text")).alias("text")))
    if not names:
        names, table = [None], np.zeros((1, 1 << BUCKET_BITS))
    model = spark.sparkContext.broadcast(table.astype(np.float32))
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    declared = F.lower(F.regexp_extract(html, r"(?is)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1))
    read = pages.select(F.col(id_col).alias("id"), host_and_path(F.col(url_col).cast("string"))[0].alias("host"), declared.alias("declared"), html.cast("binary").alias("html"))
    schema = T.StructType([*read.schema.fields[:3], *T.StructType.fromDDL("likely array<double>")])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = pa.array([_MARKUP.sub(b" ", x) for x in batch.column(3).to_pylist()], pa.binary())
            for texts in texts_of(plain):
                bucket, text = _trigrams(texts)
                n = len(texts.offsets) - 1
                size = np.bincount(text, minlength=n)
                total = np.array([np.bincount(text, row[bucket], n) for row in model.value]).T
                total *= (np.minimum(size, WORTH) / np.maximum(size, 1))[:, None]
                total -= total.max(axis=1, keepdims=True)
                yield pa.record_batch([*(batch.column(i).slice(texts.first, n) for i in range(3)), pa.array(total.tolist(), pa.list_(pa.float64()))], schema.names)

    path = run_folder(spark, "text-evidence")
    read.mapInArrow(weigh, schema).write.parquet(path)
    found = spark.read.parquet(path)
    found = found.withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1))
    k = range(len(names))

    def shares(likely: Column) -> list[Column]:
        total = sum((F.exp(likely[i]) for i in k), F.lit(0.0))
        return [F.exp(likely[i]) / total for i in k]

    def totals(by: str) -> DataFrame:
        return found.groupBy(F.col(by).alias(f"{by}_key")).agg(F.array(*map(F.sum, shares(F.col("likely")))).alias(f"{by}_n"))

    every = found.agg(*map(F.sum, shares(F.col("likely")))).first()
    every = [(x or 0) + 1 for x in every]
    prior = [F.lit(x / sum(every)) for x in every]
    for by in ("host", "domain", "suffix", "declared"):
        found = found.join(totals(by), F.col(by) == F.col(f"{by}_key"), "left")

    def smoothed(counts: Column, wider: list[Column]) -> list[Column]:
        size = sum((counts[i] for i in k), F.lit(0.0))
        return [(counts[i] + SMOOTHING * wider[i]) / (size + SMOOTHING) for i in k]

    host = smoothed(F.col("host_n"), smoothed(F.col("domain_n"), prior))

    def speaks(counts: Column, i: int) -> Column:
        """How much likelier the sign is in language i than over all; empty signs say nothing."""
        size = sum((counts[j] for j in k), F.lit(0.0))
        return F.log((counts[i] + prior[i]) / (size + 1) / prior[i])

    signs = [F.when(F.col("declared") != "", speaks(F.col("declared_n"), i)).otherwise(0.0) + F.when(F.col("suffix") != "", speaks(F.col("suffix_n"), i)).otherwise(0.0) for i in k]
    fused = found.withColumn("sum", F.array(*[F.col("likely")[i] + F.log(host[i]) + signs[i] for i in k]))
    fused = fused.withColumn("sum", F.transform("sum", lambda x: x - F.array_max("sum")))
    listed = F.array(*[F.lit(x).cast("string") for x in names])
    best = listed[(F.array_position("sum", F.array_max("sum")) - 1).cast("int")]
    text = listed[(F.array_position("likely", F.array_max("likely")) - 1).cast("int")]
    chance = 1 / sum((F.exp(F.col("sum")[i]) for i in k), F.lit(0.0))
    return fused.select(F.col("id").alias(id_col), "host", "declared", best.alias("lang"), chance.alias("probability"), text.alias("text_lang"))


def page_languages(spark: SparkSession, base: str) -> DataFrame:
    """Identify the language of every page."""
    return identify_languages(read_table(spark, base, "pages"), read_table(spark, base, "documents"))
