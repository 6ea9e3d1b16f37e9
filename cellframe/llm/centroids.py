"""K-means in exact integers: each round, a vantage-point tree over the centroids finds every vector's nearest one.

Vectors are turned into integers once and stored. A round broadcasts the tree (k centroids), assigns the vectors and
adds them up within each task, so that only one sum for each centroid and component leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellframe.session import run_folder
from cellframe.sources.tables import read_table

#: Centroids in a leaf of the tree, at the most.
LEAF = 2
#: Components stay below this, so that squared distances fit 64 bits for up to 128 components.
MOST = 1 << 27
#: Cells of the table of open nodes for a block of vectors.
_CELLS = 1 << 20


def squared(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return np.square(vectors - centroid).sum(axis=1)


class CentroidTree:
    """A vantage-point tree: a node holds one centroid and parts the others into a nearer and a farther half."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.nodes: list[tuple[np.ndarray, list[tuple[int, float, float]]]] = []
        self._grow(np.arange(len(centroids)))

    def _grow(self, members: np.ndarray) -> int:
        node = len(self.nodes)
        self.nodes.append((members, []))
        if len(members) > LEAF:
            rest = members[1:]
            away = np.sqrt(squared(self.centroids[rest], self.centroids[members[0]]))
            order = np.argsort(away, kind="stable")
            halves = np.array_split(order, 2)
            self.nodes[node] = members[:1], [(self._grow(rest[x]), away[x[0]], away[x[-1]]) for x in halves]
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid (of several, the smallest) and squared distance of each vector."""
        found = [self._search(x) for x in np.array_split(vectors, len(vectors) * len(self.nodes) // _CELLS + 1)]
        return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        number = np.zeros(len(vectors), np.int64)
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        # how near a node's centroids may be at least; infinite for nodes that are closed or not yet known
        least = np.full((len(vectors), len(self.nodes)), np.inf)
        least[:, 0] = 0
        rows = np.arange(len(vectors))
        while True:
            # each vector opens its most promising node, as long as that may hold a nearer centroid or a tie
            node = least[rows].argmin(axis=1)
            low = least[rows, node]
            going = low <= np.sqrt(best[rows])
            rows, node, low = rows[going], node[going], low[going]
            if not len(rows):
                return number, best
            for at in np.unique(node):
                here = node == at
                own, members, halves = rows[here], *self.nodes[at]
                for member in members:
                    distance = squared(vectors[own], self.centroids[member])
                    nearer = (distance < best[own]) | ((distance == best[own]) & (member < number[own]))
                    number[own[nearer]], best[own[nearer]] = member, distance[nearer]
                least[own, at] = np.inf
                for half, inner, outer in halves:
                    away = np.sqrt(distance)
                    bound = np.maximum(away - outer, inner - away) - 1e-9 * (away + outer)  # rounding never closes a node
                    least[own, half] = np.maximum(low[here], bound)


def _matrix(column: pa.Array, components: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, components)


def _next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's exact mean, rounded down; a centroid without vectors stays."""
    k, components = centroids.shape
    tree = vectors.sparkSession.sparkContext.broadcast(CentroidTree(centroids))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, components), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            held = _matrix(batch.column(0), components)
            number, _ = tree.value.nearest(held)
            for c in np.unique(number):
                total[c] += held[number == c].sum(axis=0)
            count += np.bincount(number, minlength=k)
        cells = np.arange(k * components)
        columns = cells // components, cells % components, total.ravel(), np.repeat(count, components)
        yield pa.record_batch([pa.array(x) for x in columns], ["cluster", "component", "total", "n"])

    parts = vectors.select("vector").mapInArrow(add, "cluster bigint, component bigint, total bigint, n bigint")
    means = centroids.copy()
    for row in parts.where("n > 0").groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        means[row.cluster, row.component] = row.total // row.n
    tree.unpersist()
    return means


def cluster_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 64, k: int = 8,
    rounds: int = 10, scale: int = 1024, seed: int = 3,
) -> DataFrame:
    """Per vector: its id, cluster, squared distance, cluster_inertia, inertia and the cluster's final centroid.

    Components become the integers floor(``scale`` * x). Vectors that are null or of another length are left out, as
    are those with a component that is null, not finite or 2^27 or more as an integer. The first centroids are the
    ``k`` vectors whose ids have the smallest hashes (of equal ids, the smaller vector; null ids last); with fewer
    vectors, there are fewer clusters. Ties go to the smaller cluster number. Inertia is the sum of distances, over the
    cluster and over all. Repeated rows count each; an empty table gives an empty result. Other columns are ignored.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_col)
    whole = vectors.where(F.size(vector) == components).where(
        F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < MOST, F.lit(False))))
    path = run_folder(spark, "vectors")
    quantized = F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    whole.select(F.col(id_col).alias("id"), quantized).write.option("compression", "zstd").parquet(path)
    held = spark.read.parquet(path)

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = held.orderBy(draw.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([x.vector for x in first], np.int64).reshape(-1, components)
    for _ in range(rounds if first else 0):
        centroids = _next_centroids(held, centroids)
    tree = spark.sparkContext.broadcast(CentroidTree(centroids) if first else None)
    schema = T.StructType([held.schema["id"], *T.StructType.fromDDL("cluster int, distance bigint")])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                number, distance = tree.value.nearest(_matrix(batch.column(1), components))
                yield pa.record_batch([batch.column(0), pa.array(number, pa.int32()), pa.array(distance)], schema.names)

    assigned = held.mapInArrow(assign, schema)
    inertia = {x.cluster: x.total for x in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(c, total, sum(inertia.values()), centroids[c].tolist()) for c, total in inertia.items()]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def vector_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Divide the embeddings into eight groups of near vectors; each cluster's centroid is given as a hash."""
    found = cluster_vectors(read_table(spark, base, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
