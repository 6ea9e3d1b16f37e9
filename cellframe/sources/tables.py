"""Table access by name under a base folder.

A table is a Parquet file or folder ``<base>/<name>.parquet``. Reads are lazy: callers select columns and
filter, and Catalyst pushes both into the scan (``ReadSchema`` / ``PushedFilters`` / ``PartitionFilters``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def scan_slice(df: DataFrame, **partition: str) -> DataFrame:
    """Rows of one partition slice, e.g. ``scan_slice(calls, day='20240130', minute='1200')``.

    Values compare as exact text ('0815' and '815' differ); on a partitioned table the predicate prunes folders.
    """
    from pyspark.sql import functions as F

    out = df
    for k, v in partition.items():
        out = out.where(F.col(k) == F.lit(v))
    return out
