"""Keyed table maintenance (upserts, change sets) and skew-aware counting.

Change sets are reduced per key with ``max_by`` over ``(changed_at, change_id)``, so applying a batch is one
aggregate and one join whatever the number of changes per key; no per-key loop or sort is needed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


ASSET_COLUMNS = ["asset_id", "asset_name", "asset_type", "date"]
KNOWN_OPS = ("insert", "update", "delete")


def _change_order():
    """Changes apply in (changed_at, change_id) order."""
    return F.struct(F.col("changed_at"), F.col("change_id"))


class Applied(NamedTuple):
    rows: DataFrame
    rejects: DataFrame


def inventory_slice(assets: DataFrame, pt_d: str, pt_h: str) -> DataFrame:
    return assets.where((F.col("pt_d") == pt_d) & (F.col("pt_h") == pt_h))


def latest_upserts(changes: DataFrame) -> DataFrame:
    """Per asset: its last change by (changed_at, change_id), kept when that op is exactly 'insert' or 'update'."""
    last = changes.where(F.col("asset_id").isNotNull()).groupBy("asset_id").agg(
        F.max_by(F.struct("op", "asset_name", "asset_type", "date"), _change_order()).alias("c")
    )
    return last.where(F.col("c.op").isin("insert", "update")).select(
        "asset_id", "c.asset_name", "c.asset_type", "c.date"
    )


def upsert_assets(snapshot: DataFrame, updates: DataFrame, pt_d: str, pt_h: str) -> DataFrame:
    """Snapshot rows without an update (repeats kept) plus one row per update, all stamped with the slice."""
    kept = snapshot.join(updates.select("asset_id"), "asset_id", "left_anti").select(*ASSET_COLUMNS)
    rows = kept.unionByName(updates.select(*ASSET_COLUMNS))
    return rows.withColumn("pt_d", F.lit(pt_d)).withColumn("pt_h", F.lit(pt_h))


def classify_keys(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Each updated asset id as 'update' when the snapshot has it, otherwise 'insert'."""
    present = snapshot.select("asset_id").distinct().withColumn("present", F.lit(True))
    return (
        updates.select("asset_id").distinct()
        .join(present, "asset_id", "left")
        .select("asset_id", F.when(F.col("present"), "update").otherwise("insert").alias("action"))
    )


def apply_changes(
    snapshot: DataFrame,
    changes: DataFrame,
    key: str = "asset_id",
    payload: tuple[str, ...] = ("asset_name", "asset_type", "date"),
) -> Applied:
    """Apply inserts, updates and deletes in (changed_at, change_id) order to a keyed snapshot.

    Per key the outcome depends only on the last insert-or-delete and the last insert-or-update: the key ends
    present when its last insert-or-delete is an insert, or when it has none and the snapshot has the key (an
    update of an absent key does nothing); a present key carries its last insert-or-update payload. Keys without
    changes keep all their snapshot rows. Changes with an unknown op or no key are returned as rejects. ``key``
    and ``payload`` name the registry's key and value columns (for example ``sys_name`` for an archive registry).
    """
    op = F.lower(F.trim(F.col("op")))
    valid = F.coalesce(F.col(key).isNotNull() & op.isin(*KNOWN_OPS), F.lit(False))
    typed = changes.withColumn("norm_op", op)
    good = typed.where(valid)
    rejects = typed.where(~valid).drop("norm_op")

    is_lifecycle = F.col("norm_op").isin("insert", "delete")
    has_payload = F.col("norm_op").isin("insert", "update")
    per_key = good.groupBy(key).agg(
        F.max_by(F.col("norm_op"), F.when(is_lifecycle, _change_order())).alias("last_lifecycle"),
        F.max_by(F.struct(*payload), F.when(has_payload, _change_order())).alias("payload"),
        F.count_if(has_payload).alias("payloads"),
    )
    base = snapshot.select(key, *payload).distinct()
    in_snapshot = base.select(key).distinct().withColumn("in_snapshot", F.lit(True))
    decided = per_key.join(in_snapshot, key, "left")
    present = F.when(F.col("last_lifecycle").isNotNull(), F.col("last_lifecycle") == "insert").otherwise(
        F.coalesce(F.col("in_snapshot"), F.lit(False)) & (F.col("payloads") > 0)
    )
    changed = decided.where(present).select(key, *[F.col(f"payload.{c}").alias(c) for c in payload])
    untouched = base.join(per_key.select(key), key, "left_anti")
    return Applied(untouched.unionByName(changed), rejects)


def top_per_group(df: DataFrame, keys: list[str], score: str, tie: str) -> DataFrame:
    """Per group of ``keys``: the row with the highest ``score`` (ties to the lowest ``tie``), with ``total`` (the
    group's score sum) and ``share`` = score / total (null when the total is 0). One aggregate, no sort per group."""
    cols = [c for c in df.columns if c not in keys]
    rank = F.struct((-F.col(score)).alias("__s"), F.col(tie).alias("__t"))
    g = df.groupBy(*keys).agg(F.min_by(F.struct(*cols), rank).alias("__top"), F.sum(score).alias("total"))
    return g.select(*keys, "__top.*", "total").withColumn("share", F.try_divide(F.col(score), F.col("total")))


# ---------------------------------------------------------------------------------------------------------------
# Skew-aware counting
# ---------------------------------------------------------------------------------------------------------------


def salted_count(
    df: DataFrame,
    key: str,
    hot_keys: list[str] | DataFrame | None = None,
    buckets: int = 16,
    top: int = 10,
) -> DataFrame:
    """Rows per ``key`` (null is a group) with hot keys spread over ``buckets`` salted groups.

    Hot keys are given as a list, as a DataFrame with a ``key`` column, or found as the ``top`` keys by a
    descending partial count. Stage one counts per (key, salt), stage two sums per key, so a hot key is split
    across ``buckets`` tasks; the salt hashes a per-row id, so a retried task recomputes the same salts.
    """
    if hot_keys is None:
        hot = df.groupBy(key).count().orderBy(F.col("count").desc(), F.col(key)).limit(top).select(
            F.col(key).alias("__hot")
        )
    elif isinstance(hot_keys, DataFrame):
        hot = hot_keys.select(F.col(hot_keys.columns[0]).alias("__hot"))
    else:
        hot = df.sparkSession.createDataFrame([(k,) for k in hot_keys], "__hot string")
    hot = hot.distinct().withColumn("__is_hot", F.lit(True))
    flagged = df.select(key).join(hot, F.col(key) == F.col("__hot"), "left")
    salt = F.when(F.col("__is_hot"), F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(buckets))).otherwise(0)
    partial = flagged.groupBy(key, salt.alias("__salt")).agg(F.count(F.lit(1)).alias("n"))
    return partial.groupBy(key).agg(F.sum("n").alias("n"))


def token_counts(df: DataFrame, col: str = "line") -> DataFrame:
    """Word counts: ASCII letters lower-cased, tokens are maximal runs of [a-z0-9_]."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate(F.col(col), upper, upper.lower())
    tokens = df.select(F.explode(F.split(lowered, "[^a-z0-9_]+", -1)).alias("token")).where(F.col("token") != "")
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------------------------------------------------------
# Inventory history
# ---------------------------------------------------------------------------------------------------------------


def asset_history(assets: DataFrame) -> DataFrame:
    """Periodic inventory slices as versions of each asset with the slices from and to which they held.

    A version is a run of equal (asset_name, asset_type, date) over the slices that hold the asset; null equals only
    null. Of repeated rows in a slice the lowest counts, null last. The windows order one row per asset and slice.
    """
    state = ["asset_name", "asset_type", "date"]
    rank = F.struct(*[c for name in state for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))])
    slices = assets.groupBy("asset_id", F.concat("pt_d", "pt_h").alias("slice")).agg(F.min(rank).alias("s"))
    held = slices.select("asset_id", "slice", F.struct(*[F.col(f"s.{c}") for c in state]).alias("state"))
    order = Window.partitionBy("asset_id").orderBy("slice")
    starts = F.lag("slice").over(order).isNull() | ~F.col("state").eqNullSafe(F.lag("state").over(order))
    numbered = held.withColumn("starts", starts).withColumn("version_no", F.sum(F.col("starts").cast("int")).over(order))
    versions = numbered.groupBy("asset_id", F.col("version_no").cast("int").alias("version_no")).agg(
        F.first("state").alias("state"), F.min("slice").alias("valid_from"), F.count(F.lit(1)).alias("n_slices"))
    until = F.lead("valid_from").over(Window.partitionBy("asset_id").orderBy("version_no"))
    return versions.select("asset_id", "version_no", "state.*", "valid_from", until.alias("valid_to"), "n_slices")
