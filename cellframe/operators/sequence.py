"""Ordered-neighbour operators that stay parallel under key skew.

``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to one task; one hot subscriber holding a large
share of the rows would then stall the whole stage. These helpers window each key per *bucket* instead, where the
bucket is a coarse value that never decreases along the order (the hour or day of the first order column). The
first row of each bucket takes its neighbour from a small per-(key, bucket) summary, which has at most one row per
bucket, so the result equals the plain per-key window while the heavy work spreads over ``keys x buckets`` tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"
_RN = "__rn"
_CARRY = "__carry"


def _null_safe_on(left: str, right: str, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols])


def with_neighbor(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    cols: list[str],
    bucket: Column,
    prefix: str = "prev_",
    direction: str = "prev",
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``cols``: the value on the previous (or next) row of the same key.

    ``order`` columns should be non-null; ``bucket`` must be non-decreasing along ``order`` within a key.
    Rows that tie on every ``order`` column are ordered arbitrarily, so ``cols`` should be order columns or
    values that do not depend on that choice.
    """
    if direction not in ("prev", "next"):
        raise ValueError("direction must be 'prev' or 'next'")
    forward = direction == "prev"
    ordering = [F.col(c).asc_nulls_first() if forward else F.col(c).desc_nulls_last() for c in order]
    d = df.withColumn(_BUCKET, bucket)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*ordering)
    d = d.withColumn(_RN, F.row_number().over(w))
    for c in cols:
        d = d.withColumn(prefix + c, F.lag(c).over(w))

    # Per (key, bucket): the row that the next bucket's first row sees as its neighbour.
    order_key = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in cols])
    edge = F.max_by(payload, order_key) if forward else F.min_by(payload, order_key)
    summary = d.groupBy(*keys, _BUCKET).agg(edge.alias("__edge"))
    w2 = Window.partitionBy(*keys).orderBy(F.col(_BUCKET).asc() if forward else F.col(_BUCKET).desc())
    summary = summary.select(*keys, _BUCKET, F.lag("__edge").over(w2).alias(_CARRY))

    s = summary.alias("s")
    joined = d.alias("d").join(s, _null_safe_on("d", "s", [*keys, _BUCKET]), "left")
    out_cols = [F.col(f"d.{c}") for c in d.columns if c not in [prefix + x for x in cols]]
    fixed = [
        F.when(F.col(f"d.{_RN}") == 1, F.col(f"s.{_CARRY}")[c]).otherwise(F.col(f"d.{prefix + c}")).alias(prefix + c)
        for c in cols
    ]
    return joined.select(*out_cols, *fixed).drop(_RN, _BUCKET)


def with_run_number(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    change: Column,
    bucket: Column,
    name: str = "run_no",
) -> DataFrame:
    """Number runs of consecutive rows: ``name`` = 1 + number of rows so far (in order) where ``change`` is true.

    ``change`` must already be evaluated per row (for example from :func:`with_neighbor`): true on the first row
    of every run except the key's very first row, where it must be false or null. Like :func:`with_neighbor`
    the running count is computed per bucket and offset by the totals of earlier buckets.
    """
    d = df.withColumn(_BUCKET, bucket).withColumn("__chg", F.coalesce(change, F.lit(False)).cast("int"))
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*[F.col(c) for c in order]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    d = d.withColumn("__local", F.sum("__chg").over(w))
    totals = d.groupBy(*keys, _BUCKET).agg(F.sum("__chg").alias("__tot"))
    w2 = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, _BUCKET, F.coalesce(F.sum("__tot").over(w2), F.lit(0)).alias("__offset"))
    t = totals.alias("t")
    joined = d.alias("d").join(t, _null_safe_on("d", "t", [*keys, _BUCKET]), "left")
    keep = [F.col(f"d.{c}") for c in d.columns if c not in ("__chg", "__local", _BUCKET)]
    run = (F.lit(1) + F.col("t.__offset") + F.col("d.__local")).cast("int").alias(name)
    return joined.select(*keep, run)


def with_value_runs(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    bucket: Column,
    name: str = "run_no",
) -> DataFrame:
    """Number the runs of consecutive rows (per key, in order) that share ``value``: 1 for the first run.

    One bucketed pass: within each (key, bucket) a window finds local changes; a per-bucket table of first and
    last values and change counts gives, over the key's buckets, whether a bucket starts a new run and how many
    runs precede it. Rows that tie on every ``order`` column must share ``value``.
    """
    d = df.withColumn(_BUCKET, bucket)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*[F.col(c) for c in order])
    prev = F.lag(value).over(w)
    d = d.withColumn("__chg", (prev.isNotNull() & (prev != F.col(value))).cast("int"))
    d = d.withColumn("__local", F.sum("__chg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    order_key = F.struct(*[F.col(c) for c in order])
    per_bucket = d.groupBy(*keys, _BUCKET).agg(
        F.min_by(value, order_key).alias("__first"),
        F.max_by(value, order_key).alias("__last"),
        F.sum("__chg").alias("__inner"),
    )
    wb = Window.partitionBy(*keys).orderBy(_BUCKET)
    prev_last = F.lag("__last").over(wb)
    per_bucket = per_bucket.withColumn(
        "__edge", (prev_last.isNotNull() & (prev_last != F.col("__first"))).cast("int")
    )
    runs_before = F.coalesce(
        F.sum(F.col("__inner") + F.col("__edge")).over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    per_bucket = per_bucket.select(*keys, _BUCKET, (runs_before + F.col("__edge")).alias("__offset"))
    t = per_bucket.alias("t")
    joined = d.alias("d").join(t, _null_safe_on("d", "t", [*keys, _BUCKET]), "left")
    keep = [F.col(f"d.{c}") for c in d.columns if c not in ("__chg", "__local", _BUCKET)]
    run = (F.lit(1) + F.col("t.__offset") + F.col("d.__local")).cast("int").alias(name)
    return joined.select(*keep, run)


def with_last_known(events: DataFrame, states: DataFrame, key: str, time: str, values: list[str], unit: str = "hour") -> DataFrame:
    """Add to each event the latest state of its ``key`` at or before its ``time``, however old: struct ``last``.

    ``states`` has the columns ``key``, ``time`` and ``values``, and one row per key and time; ``last`` holds its time
    and values, and is null if there is none or the event has no key or time. Both sides are merged in order within
    each (key, ``unit`` of time); a small table carries the last state of one unit over to the next ones, so a hot key
    is spread over as many tasks as it has units.
    """
    known = F.col(key).isNotNull() & F.col(time).isNotNull()
    state = F.struct(time, *values)
    rows = events.where(known).select(F.col(key).alias("__key"), F.col(time).alias("__time"), F.struct("*").alias("event"))
    facts = states.where(known).select(F.col(key).alias("__key"), F.col(time).alias("__time"), state.alias("state"))
    both = rows.unionByName(facts, allowMissingColumns=True).withColumn(_BUCKET, F.date_trunc(unit, "__time"))
    # at the same time, states come first
    w = Window.partitionBy("__key", _BUCKET).orderBy("__time", F.col("event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    merged = both.withColumn("last", F.last("state", ignorenulls=True).over(w)).where("event is not null")

    earlier = Window.partitionBy("__key").orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    edges = both.groupBy("__key", _BUCKET).agg(F.max("state").alias("edge"))
    carried = edges.select("__key", _BUCKET, F.last("edge", ignorenulls=True).over(earlier).alias(_CARRY)).where(F.col(_CARRY).isNotNull())
    found = merged.join(carried, ["__key", _BUCKET], "left").select("event.*", F.coalesce("last", _CARRY).alias("last"))
    return found.unionByName(events.where(~known), allowMissingColumns=True)


def trailing_windows(summaries: DataFrame, keys: list[str], step: str, span: int, merged: dict[str, Column]) -> DataFrame:
    """For each key and step, ``merged`` over the summaries of that step and the ``span`` - 1 before it.

    ``step`` is a whole number, such as a day, with any number of summaries per key; a row results wherever one of them
    counts. Summaries are sent once and shared by all windows that overlap them; only bare steps are added.
    """
    steps = summaries.select(*keys, F.explode(F.sequence(F.col(step), F.col(step) + span - 1)).alias(step)).distinct()
    both = summaries.unionByName(steps.withColumn("__step", F.lit(True)), allowMissingColumns=True)
    w = Window.partitionBy(*keys).orderBy(step).rangeBetween(1 - span, 0)
    return both.select(*keys, step, "__step", *[v.over(w).alias(k) for k, v in merged.items()]).where("__step").drop("__step")
