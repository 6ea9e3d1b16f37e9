"""Groups of similar rows by their numeric columns (k-means on standardised columns)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cellframe.session import run_folder


def standard_points(rows: DataFrame, key: str) -> DataFrame:
    """(key, point): the numeric columns, null as 0, less their mean and over their population deviation.

    Constant columns are left out.
    """
    names = [f.name for f in rows.schema if isinstance(f.dataType, NumericType) and f.name != key]
    filled = rows.select(key, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in names])
    measures = {"mean": F.avg, "sd": F.stddev_pop, "lo": F.min, "hi": F.max}
    stats = filled.agg(*[f(c).alias(f"{name} {c}") for c in names for name, f in measures.items()]).first()
    varying = [c for c in names if stats[f"lo {c}"] != stats[f"hi {c}"]]
    scaled = [(F.col(c) - stats[f"mean {c}"]) / stats[f"sd {c}"] for c in varying]
    return filled.select(key, F.array(*scaled).cast("array<double>").alias("point"))


def segments(rows: DataFrame, key: str, k: int = 8, starts: int = 5) -> DataFrame:
    """(key, segment, distance): each row's group and its Euclidean distance to the group's centre.

    The best of ``starts`` k-means runs counts. With fewer than ``k`` distinct points each of them is a segment.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, "segment-points")
    standard_points(rows, key).write.parquet(folder)
    points = spark.read.parquet(folder)
    distinct = points.select("point").distinct()
    if distinct.limit(k).count() < k:
        number = F.row_number().over(Window.orderBy("point")) - 1  # fewer than k rows
        return points.join(distinct.withColumn("segment", number), "point").select(key, "segment", F.lit(0.0).alias("distance"))
    vectors = points.withColumn("features", array_to_vector("point"))
    runs = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, predictionCol="segment").fit(vectors) for seed in range(starts)]
    best = min(runs, key=lambda run: (k - sum(size > 0 for size in run.summary.clusterSizes), run.summary.trainingCost))
    centres = spark.createDataFrame(
        [(i, centre.tolist()) for i, centre in enumerate(best.clusterCenters())], "segment int, centre array<double>")
    squares = F.zip_with("point", "centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))
    return best.transform(vectors).join(F.broadcast(centres), "segment").select(key, "segment", distance.alias("distance"))
