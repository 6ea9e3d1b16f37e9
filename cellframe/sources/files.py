"""File and database readers and writers at the edges of the jobs.

Every reader declares its schema (no inference), and every writer states how it treats existing data:

* :func:`append_partitions`    adds files to the named partitions and never rewrites existing ones;
* :func:`overwrite_partitions` replaces only the partitions present in the data (dynamic overwrite);
* :func:`overwrite_slice`      replaces one named slice even when the new data is empty;
* :func:`export_delimited`     replaces a whole folder with a fixed number of text files.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from cellframe.session import run_folder


def _literal_pattern(sep: str) -> str:
    """A Java regular expression matching ``sep`` literally."""
    return "\\Q" + sep + "\\E"


# ---------------------------------------------------------------------------------------------------------------
# Partitioned Parquet tables
# ---------------------------------------------------------------------------------------------------------------


def append_partitions(df: DataFrame, path: str, by: list[str], fmt: str = "parquet", small: bool = False) -> None:
    """Append rows to a table partitioned by ``by``; existing partitions and files are left untouched.

    Tasks are sized by the bytes they write. With ``small``, for very many small partitions, all cores share the
    partitions instead, since most of the time goes into making files; each partition then gets one file.
    """
    tasks = 4 * df.sparkSession.sparkContext.defaultParallelism
    dealt = df.repartition(tasks, *by) if small else df.hint("rebalance", *by)
    dealt.write.mode("append").partitionBy(*by).format(fmt).save(path)


def overwrite_partitions(df: DataFrame, path: str, by: list[str], fmt: str = "parquet") -> None:
    """Replace the partitions present in ``df`` and keep every other partition (dynamic partition overwrite)."""
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .format(fmt)
        .save(path)
    )


def overwrite_slice(df: DataFrame, path: str, slice_values: dict[str, str], fmt: str = "parquet") -> None:
    """Replace one slice (``{'day': '20240130'}``) of a partitioned table, clearing it when ``df`` is empty.

    The slice columns are dropped from the data and encoded in the folder, like a static
    ``INSERT OVERWRITE ... PARTITION (...)``.
    """
    folder = os.path.join(path, *[f"{k}={v}" for k, v in slice_values.items()])
    df.drop(*slice_values).write.mode("overwrite").format(fmt).save(folder)


def store(df: DataFrame, name: str, output: str | None, write: Callable[[DataFrame, str], None]) -> DataFrame:
    """Compute a job's rows once, put them in place by ``write(rows, folder)`` and return them as stored.

    The folder is ``output``, or a new one named after the job under the session's checkpoint folder.
    """
    spark = df.sparkSession
    staged = run_folder(spark, f"{name}-rows")
    df.write.parquet(staged)
    rows = spark.read.schema(df.schema).parquet(staged)
    write(rows, output or run_folder(spark, name))
    return rows


def read_partitioned(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned folder under a declared schema; partition columns keep their declared (text) type.

    Partitions may be very many and small, so each task lists a share of them. By default each would get its own task.
    """
    listing_tasks = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(listing_tasks)
    spark.conf.set(listing_tasks, spark.sparkContext.defaultParallelism)
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    finally:
        spark.conf.set(listing_tasks, before)


def with_provenance(df: DataFrame, partitions: tuple[str, ...] = ("day", "minute")) -> DataFrame:
    """Add the file each row came from and the ``name=value`` partition values named in that file's path."""
    path = F.col("_metadata.file_path")
    out = df.withColumn("file_path", path)
    for p in partitions:
        out = out.withColumn(p, F.regexp_extract(path, f"/{p}=([^/]*)/", 1))
    return out


# ---------------------------------------------------------------------------------------------------------------
# Delimited text
# ---------------------------------------------------------------------------------------------------------------


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, sep: str = "\t"
) -> tuple[DataFrame, DataFrame]:
    """Headerless delimited text under a declared all-text schema: (rows, rejects).

    A line is a row when it has exactly as many fields as the schema (empty and trailing fields count); empty
    fields become null. Lines of any other width are returned as rejects with their width.
    """
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), _literal_pattern(sep), -1)
    with_parts = lines.select(F.col("value").alias("line"), parts.alias("__f"))
    width = len(schema.fields)
    ok = F.size("__f") == width
    rows = with_parts.where(ok).select(
        *[F.nullif(F.get(F.col("__f"), i), F.lit("")).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    )
    rejects = with_parts.where(~ok).select("line", F.size("__f").alias("fields"))
    return rows, rejects


def read_landing_text(spark: SparkSession, path: str, whole_file: bool = False) -> DataFrame:
    """Text files of a landing folder as ``(path, received_at, line)`` rows, ready for the log parsers.

    Each line is a row, or with ``whole_file`` each file is one row (for feeds that write one record per file).
    ``received_at`` is the file's modification time.
    """
    raw = spark.read.option("wholetext", whole_file).text(path)
    return raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("line"),
    )


def export_delimited(df: DataFrame, path: str, sep: str = ",", files: int = 10) -> None:
    """Replace ``path`` with headerless delimited text in ``files`` files.

    Nulls are empty fields; values containing the separator or a quote are quoted, with quotes doubled.
    """
    (
        df.repartition(files)
        .write.mode("overwrite")
        .option("header", False)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .csv(path)
    )


def read_exported(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )


# ---------------------------------------------------------------------------------------------------------------
# Advisory XML
# ---------------------------------------------------------------------------------------------------------------

ADVISORY_SCALARS = [
    "number", "title", "serverity", "isevent", "submittime", "opentime", "discoverername", "formalway",
    "description", "patchname", "patchdescription",
]
ADVISORY_XML_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ADVISORY_SCALARS[:3]]
    + [StructField("products", StructType([StructField("product", ArrayType(StringType()))]))]
    + [StructField(c, StringType()) for c in ADVISORY_SCALARS[3:]]
)


def read_advisories(spark: SparkSession, path: str, row_tag: str = "vulnerability") -> DataFrame:
    """``<vulnerability>`` records to 12 text columns; the product list is joined by U+0001 in document order.

    The schema is declared so a record with a single ``<product>`` still reads as a one-element list.
    """
    raw = (
        spark.read.format("xml")
        .option("rowTag", row_tag)
        .option("ignoreSurroundingSpaces", False)
        .schema(ADVISORY_XML_SCHEMA)
        .load(path)
    )
    items = F.col("products.product")
    products = F.when(F.size(F.coalesce(items, F.array())) > 0, F.array_join(items, "\u0001"))
    return raw.select(*ADVISORY_SCALARS[:3], products.alias("products"), *ADVISORY_SCALARS[3:])


# ---------------------------------------------------------------------------------------------------------------
# Nested ORC
# ---------------------------------------------------------------------------------------------------------------


def write_nested_orc(df: DataFrame, path: str, by: list[str]) -> None:
    """Write nested rows as ORC in partition folders (for example province and date)."""
    df.write.mode("overwrite").partitionBy(*by).orc(path)


def read_nested_orc(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ORC files under ``path`` with a reader schema; columns bind by name, whatever the writer's order."""
    return spark.read.schema(schema).orc(path).select(*[f.name for f in schema.fields])


# ---------------------------------------------------------------------------------------------------------------
# JDBC
# ---------------------------------------------------------------------------------------------------------------


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table in ``partitions`` parallel ranges of an integer ``column``.

    The bounds only shape the ranges: rows outside them go to the first and last range, so every row is read once.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("partitionColumn", column).option("lowerBound", lower).option("upperBound", upper)
    reader = reader.option("numPartitions", partitions)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000,
               properties: dict[str, str] | None = None) -> None:
    """Append rows to a relational table with batched inserts."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
