"""How far each row departs from the rest, by how soon random splits set it apart (an isolation forest)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from cellframe.session import run_folder

TREES = 256
TREE_ROWS = 256
DEPTH = 8
POOL_ROWS = 1 << 14
"""About this many rows, chosen by a hash of their key, are fetched to grow the trees; all rows are scored."""


def usual_depth(n: int) -> float:
    """Mean depth at which a random search tree of ``n`` different values holds a value."""
    return 2 * (math.log(n - 1) + 0.5772) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow(points: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A tree of random splits as (column, threshold, depth) by node; node i's children are 2i + 1 and 2i + 2.

    Leaves have column -1; their depth includes what their rows would still need to be told apart.
    """
    column = np.full(2 ** (DEPTH + 1) - 1, -1)
    threshold, depth = np.zeros(len(column)), np.zeros(len(column))
    open_nodes = [(0, 0, points)]
    while open_nodes:
        node, level, held = open_nodes.pop()
        low, high = held.min(axis=0), held.max(axis=0)
        varying = np.flatnonzero(low < high)
        if level == DEPTH or not len(varying):
            depth[node] = level + usual_depth(len(held))
            continue
        chosen = random.choice(varying)
        # below the highest value, so that no side is empty
        cut = min(random.uniform(low[chosen], high[chosen]), np.nextafter(high[chosen], low[chosen]))
        column[node], threshold[node] = chosen, cut
        above = held[:, chosen] > cut
        open_nodes += [(2 * node + 1, level + 1, held[~above]), (2 * node + 2, level + 1, held[above])]
    return column, threshold, depth


def mean_depth(trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]], points: np.ndarray) -> np.ndarray:
    """The depth of the leaf that each point falls into, averaged over the trees."""
    total, each = np.zeros(len(points)), np.arange(len(points))
    for column, threshold, depth in trees:
        node = np.zeros(len(points), dtype=int)
        for _ in range(DEPTH):
            inner = np.flatnonzero(column[node] >= 0)
            at = node[inner]
            node[inner] = 2 * at + 1 + (points[each[inner], column[at]] > threshold[at])
        total += depth[node]
    return total / len(trees)


def outlier_scores(rows: DataFrame, key: str) -> DataFrame:
    """(key, score) of every row: near 1 for rows unlike all others, about 0.5 and less for usual ones.

    Compares the numeric columns, null and NaN read as 0, fractions to six decimals. Equal rows have equal scores and
    reruns agree. A lone row has no score.
    """
    spark = rows.sparkSession
    numbers = [f for f in rows.schema if isinstance(f.dataType, NumericType) and f.name != key]
    values = [F.coalesce(F.nanvl(F.col(f"`{f.name}`").cast("double"), F.lit(0.0)), F.lit(0.0)) for f in numbers]
    # sums of fractions may differ in their last digits between reruns
    values = [v if isinstance(f.dataType, IntegralType) else F.round(v, 6) for f, v in zip(numbers, values)]
    folder = run_folder(spark, "outlier-points")
    rows.select(key, F.array(*values).cast("array<double>").alias("point")).write.parquet(folder)
    points = spark.read.parquet(folder)
    count = points.count()
    if count < 2:
        return points.select(key, F.lit(None).cast("double").alias("score"))

    share = min(1.0, POOL_ROWS / count)
    chosen = F.pmod(F.xxhash64(key), F.lit(1 << 32)) < int(share * (1 << 32))
    pool = np.array(sorted(row.point for row in points.where(chosen).select("point").toLocalIterator()))
    taken = min(TREE_ROWS, len(pool))
    random = np.random.default_rng(0)
    trees = [grow(pool[random.choice(len(pool), taken, replace=False)], random) for _ in range(TREES)]

    @F.pandas_udf("double")
    def depth(point: pd.Series) -> pd.Series:
        return pd.Series(mean_depth(trees, np.stack(point.to_list())))

    return points.select(key, F.pow(F.lit(2.0), -depth("point") / usual_depth(taken)).alias("score"))
