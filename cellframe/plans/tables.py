"""Registry and inventory jobs, skew-aware counts and log word counts.

``*_SQL`` constants state the fixed results in plain SQL for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellframe.operators import tables as tb
from cellframe.sources import files
from cellframe.sources.tables import read_table

PT_D = "20240130"
PT_H = "21"
HOT_NUMBER = "17100000000"


def _snapshot(spark: SparkSession, base: str, pt_d: str, pt_h: str) -> DataFrame:
    return tb.inventory_slice(read_table(spark, base, "assets"), pt_d, pt_h)


def _updates(spark: SparkSession, base: str) -> DataFrame:
    return tb.latest_upserts(read_table(spark, base, "asset_changes"))


def asset_inventory_upsert(
    spark: SparkSession, base: str, pt_d: str = PT_D, pt_h: str = PT_H, output: str | None = None
) -> DataFrame:
    """The registry's current rows upserted into one hourly inventory slice; the slice is overwritten in place."""
    rows = tb.upsert_assets(_snapshot(spark, base, pt_d, pt_h), _updates(spark, base), pt_d, pt_h)
    place = {"pt_d": pt_d, "pt_h": pt_h}
    return files.store(rows, "asset-inventory", output, lambda found, path: files.overwrite_slice(found, path, place))


def asset_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each asset over the inventory slices, with the time over which it held."""
    return tb.asset_history(read_table(spark, base, "assets"))


def classify_keys(spark: SparkSession, base: str, pt_d: str = PT_D, pt_h: str = PT_H) -> DataFrame:
    return tb.classify_keys(_snapshot(spark, base, pt_d, pt_h), _updates(spark, base))


def registry_change_apply(spark: SparkSession, base: str, pt_d: str = PT_D, pt_h: str = PT_H) -> DataFrame:
    """A batch of insert, update and delete requests applied to the registry snapshot of one slice."""
    return tb.apply_changes(_snapshot(spark, base, pt_d, pt_h), read_table(spark, base, "asset_changes")).rows


def registry_change_rejects(spark: SparkSession, base: str, pt_d: str = PT_D, pt_h: str = PT_H) -> DataFrame:
    return tb.apply_changes(_snapshot(spark, base, pt_d, pt_h), read_table(spark, base, "asset_changes")).rejects


def salted_count(spark: SparkSession, base: str, hot: tuple[str, ...] = (HOT_NUMBER,), buckets: int = 16) -> DataFrame:
    """Rows per subscriber number with the named hot numbers spread over ``buckets`` tasks."""
    return tb.salted_count(read_table(spark, base, "call_records"), "phone", list(hot) if hot else None, buckets)


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    return tb.token_counts(read_table(spark, base, "log_lines"), "line")


_SNAP = f"snap AS (SELECT * FROM assets WHERE pt_d = '{PT_D}' AND pt_h = '{PT_H}')"
_UPD = """upd AS (
  SELECT asset_id, asset_name, asset_type, date FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY changed_at DESC, change_id DESC) AS rk
    FROM asset_changes WHERE asset_id IS NOT NULL)
  WHERE rk = 1 AND op IN ('insert', 'update'))"""

ASSET_INVENTORY_UPSERT_SQL = f"""
WITH {_SNAP}, {_UPD}
SELECT asset_id, asset_name, asset_type, date, '{PT_D}' AS pt_d, '{PT_H}' AS pt_h
FROM snap WHERE asset_id NOT IN (SELECT asset_id FROM upd)
UNION ALL
SELECT asset_id, asset_name, asset_type, date, '{PT_D}' AS pt_d, '{PT_H}' AS pt_h FROM upd
"""

CLASSIFY_KEYS_SQL = f"""
WITH {_SNAP}, {_UPD}
SELECT asset_id, CASE WHEN asset_id IN (SELECT asset_id FROM snap) THEN 'update' ELSE 'insert' END AS action
FROM upd
"""

SALTED_COUNT_SQL = "SELECT phone, count(*) AS n FROM call_records GROUP BY phone"

TOKEN_COUNTS_SQL = """
SELECT token, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                          '[^a-z0-9_]+')) AS token
      FROM log_lines)
WHERE token <> '' GROUP BY token
"""

REGISTRY_CHANGE_REJECTS_SQL = """
SELECT * FROM asset_changes
WHERE asset_id IS NULL OR coalesce(lower(trim(op)) NOT IN ('insert', 'update', 'delete'), true)
"""

ASSET_HISTORY_SQL = """
WITH s AS (SELECT asset_id, pt_d || pt_h AS slice, asset_name, asset_type, date FROM assets
           QUALIFY row_number() OVER (PARTITION BY asset_id, pt_d || pt_h
             ORDER BY asset_name NULLS LAST, asset_type NULLS LAST, date NULLS LAST) = 1),
c AS (SELECT *, CASE WHEN lag(slice) OVER w IS NOT NULL AND asset_name IS NOT DISTINCT FROM lag(asset_name) OVER w
                      AND asset_type IS NOT DISTINCT FROM lag(asset_type) OVER w
                      AND date IS NOT DISTINCT FROM lag(date) OVER w THEN 0 ELSE 1 END AS starts
      FROM s WINDOW w AS (PARTITION BY asset_id ORDER BY slice)),
v AS (SELECT *, sum(starts) OVER (PARTITION BY asset_id ORDER BY slice) AS no FROM c)
SELECT asset_id, no::INT AS version_no, any_value(asset_name) AS asset_name, any_value(asset_type) AS asset_type,
       any_value(date) AS date, min(slice) AS valid_from,
       lead(min(slice)) OVER (PARTITION BY asset_id ORDER BY no) AS valid_to, count(*) AS n_slices
FROM v GROUP BY asset_id, no
"""
