"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellframe.session import run_folder


def components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (a, b) with the smallest node it is connected to: node, component.

    Each round hangs a node's neighbours on the smallest of them, first the larger and then the smaller ones, until
    every component is a star. Rounds grow with the logarithm of the longest path. Minima are partial aggregations and
    go back to the edges by a join, so a node with many neighbours needs no task of its own.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = run_folder(spark, "edges")
        df.write.parquet(path)
        return spark.read.parquet(path)

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # a is always the larger end
    ends = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = stored(edges.where("a <> b").select(*ends).distinct())
    before, after = None, state(now)
    while before != after:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        larger = stored(larger.where("a <> b"))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = stored(smaller.unionByName(least.withColumnRenamed("m", "b")).where("a <> b").select(*ends).distinct())
        before, after = after, state(now)
    roots = now.select(F.col("b").alias("node")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
