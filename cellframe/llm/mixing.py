"""Mixes sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis).

Each document draws an exponential key divided by its quality weight. A source first gives as many complete epochs as
its target holds, then its documents in key order until the rest of the target is filled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellframe.llm.hashing import text_column, texts_of
from cellframe.sources.tables import read_table

#: Documents of a source whose prefix sum one task computes, about.
SLICE_ROWS = 2_000


def sized(documents: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    """Per document: id, source, version (hash of the text), size in words, and a quality weight.

    The weight is the share of bytes that are no digits, capitals or symbols, but 0.05 at the least.
    """
    text = text_column(F.col(text_col))
    docs = documents.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(text).alias("version"), text.alias("text"))
    schema = T.StructType([*docs.schema.fields[:3], *T.StructType.fromDDL("size bigint, weight double")])
    plain = np.ones(256)
    plain[33:97] = plain[123:127] = 0
    plain[[33, 39, 44, 45, 46, 63]] = 1  # ! ' , - . ?

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, weights = [], []
            for texts in texts_of(batch.column(3)):
                data, offsets = texts.data, texts.offsets
                inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
                starts = inside.copy()
                starts[1:] &= ~inside[:-1]
                first = offsets[:-1][np.diff(offsets) > 0]
                starts[first] = inside[first]
                words, good = (np.append(0, np.cumsum(x)) for x in (starts, plain[data]))
                sizes.append(np.diff(words[offsets]))
                weights.append(np.maximum(np.diff(good[offsets]) / np.maximum(np.diff(offsets), 1), 0.05))
            none = [np.zeros(0)]
            yield pa.record_batch([*batch.columns[:3], pa.array(np.concatenate(sizes + none).astype(np.int64)), pa.array(np.concatenate(weights + none))], schema.names)

    return docs.mapInArrow(measure, schema)


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Target words of each source: the total of all sizes shared by weight.

    Sources in code point order, null last, weigh ``weights``, repeating. No target exceeds ``most`` times its source's
    size; the excess is shared again by weight. Works on one row for each source.
    """
    listed = F.array(*map(F.lit, map(float, weights)))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    table = table.withColumn("w", listed[(F.row_number().over(by_name) - 1) % len(weights)])
    table = table.withColumn("cap", F.col("source_size") * float(most))
    # sources reach their caps in this order as the common level (words for each unit of weight) rises
    order = Window.orderBy(F.col("cap") / F.col("w"), "source").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(order), F.lit(0))) / (
        F.sum("w").over(every) - F.coalesce(F.sum("w").over(order), F.lit(0)))
    table = table.withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("cap") / F.col("w"), F.col("level"))
    table = table.withColumn("level", F.first(fits, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    target = F.least("cap", F.coalesce(F.col("level") * F.col("w"), "cap"))
    return table.select("source", "source_size", target.alias("target"))


def mix_sources(
    documents: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
    weights: Sequence[float] = (5, 2, 1), most: float = 3, seed: int = 0,
) -> DataFrame:
    """Per document: its id, source, size in words, source_size, target (its source's) and taken, the words to use.

    ``taken`` counts repeats: a document of 100 words taken two and a half times has 250. At most one document of a
    source is cut; the mix uses its first words. The same input and seed give the same mix. Null and empty texts have
    size 0 and nothing is taken of them; a null source is a source; repeated rows are sampled each on its own; other
    columns are ignored.
    """
    sizes = sized(documents, id_col, source_col, text_col)
    table = source_targets(sizes, weights, most)
    counts = sizes.groupBy("source").agg(F.count("*").alias("rows")).withColumnRenamed("source", "name")
    table = table.join(counts, F.col("source").eqNullSafe(F.col("name"))).select(F.col("source").alias("name"), "source_size", "target", "rows")
    # uniform in (0, 1), then exponential
    draw = (F.shiftrightunsigned(F.xxhash64("id", "version", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    drawn = sizes.join(table, F.col("source").eqNullSafe(F.col("name"))).withColumn("key", -F.log(draw) / F.col("weight"))
    # slices of the key range, so that no task has to order a whole source
    slices = F.ceil(F.col("rows") / SLICE_ROWS)
    drawn = drawn.withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * slices))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = drawn.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    sums = sums.select(F.col("source").alias("s"), F.col("slice").alias("k"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    inner = Window.partitionBy("source", "slice").orderBy("key", "id", "version").rowsBetween(Window.unboundedPreceding, -1)
    placed = drawn.withColumn("within", F.coalesce(F.sum("size").over(inner), F.lit(0)))
    placed = placed.join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("k")))
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.round(F.col("target") - epochs * F.col("source_size")) - F.col("start") - F.col("within")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return placed.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Mix the sources of all documents to weights of 5, 2 and 1, repeating, with three epochs at the most."""
    return mix_sources(read_table(spark, base, "documents"))
