"""Corpus pipeline: from raw documents to a training mix, in five stages.

Each stage reads what the one before it kept and wrote. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.llm.byte_string_dedup import remove_repeated_strings
from cellframe.llm.decontamination import find_leaks
from cellframe.llm.jaccard_join import near_duplicates
from cellframe.llm.mixing import mix_sources
from cellframe.llm.ordinal import grade_documents, label_grades
from cellframe.session import run_folder
from cellframe.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a key: id and hash of the text, as ids may be null or shared. Keys without an id sort last."""
    return docs.withColumn("key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("version")))


def _with_keys(keyed: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose keys are chosen."""
    return keyed.join(chosen.select("key"), "key", "left_semi")


def good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the documents that the grading model takes for good text."""
    keyed = _keyed(docs)
    graded = grade_documents(keyed, label_grades(read_table(spark, base, "labels")), 3, key_col="key")
    return _with_keys(keyed, graded.where("kept")).drop("key")


def one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and of repeated rows one."""
    keyed = _keyed(docs)
    first = _with_keys(keyed, near_duplicates(keyed, "key").where("key = component_id"))
    return first.dropDuplicates(["key"]).drop("key")


def without_repeated_strings(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut the strings of 200 bytes or more that repeat; documents of which nothing is left go."""
    keyed = _keyed(docs)
    cut = remove_repeated_strings(keyed, "key").where("n_removed > 0").select("key", "kept").dropDuplicates(["key"])
    joined = keyed.join(cut, "key", "left").where("kept is null or trim(kept) <> ''")
    text = F.coalesce("kept", "text")
    return joined.withColumn("text", text).withColumn("n_chars", F.length(text).cast("bigint")).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the documents that hold no benchmark passage."""
    keyed = _keyed(docs)
    leaks = find_leaks(keyed, read_table(spark, base, "benchmark"), "key")
    return _with_keys(keyed, leaks.where("not leaked")).drop("key")


def mixed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", one_of_each_group),
    ("suffix-array dedup", without_repeated_strings),
    ("benchmark decontamination", without_benchmarks),
    ("mixing sources to target weights", mixed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``; each result is stored in the run's folder and read again."""
    docs = read_table(spark, base, "documents")
    for _, stage in STAGES:
        path = run_folder(spark, "corpus")
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
